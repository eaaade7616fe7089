"""Group near-duplicate documents with an exact Jaccard join on word shingles.

1. Documents with equal shingle sets are collapsed; one stands for all.
2. A document can only link to another one if most of its shingles occur
   elsewhere.  A fixed half of all possible shingles is compared over the whole
   corpus, which leaves the few documents with enough company.
3. Those are partitioned into groups of similar documents by a min-hash of their
   sets.  Each group stores the union of its shingles as the columns of a 0/1
   matrix with a row for each member, whose product gives all intersections.
   Linked documents continue as one, and groups are formed anew by another
   min-hash until the last rounds link little.
4. What is left is compared across groups: a document asks the groups that its
   rarest shingles lead to, the overlap with a group's union bounds the overlap
   with any member, and only qualifying groups are opened.

Null texts and texts without words have no shingles and link with nothing; texts
of fewer words than a shingle have one.  Rows without an id link with nothing.
Repeated rows are copies of one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from changeflow.llm import meeting
from changeflow.llm.arrow import append_columns
from changeflow.llm.components import connected_components, smallest_linked
from changeflow.llm.wordhash import FACTOR, mixed, run_keys, word_numbers
from changeflow.session import fresh_dir

SHINGLE = 5
#: Documents link when their Jaccard similarity is at least this many hundredths.
PERCENT = 80


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted numbers; A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    return np.unique(run_keys(word_numbers(words), np.arange(len(words) - size + 1), size))


def _sampled(keys: np.ndarray) -> np.ndarray:
    """The half of the shingles that is compared over the whole corpus."""
    return keys[keys & np.uint64(1 << 35) == 0]


#: What is known of a document's set: its size, that of its sample, and a hash of all shingles.
DIGEST = np.dtype([("n_shingles", "<i8"), ("n_sampled", "<i8"), ("set_key", "V16")])


def _digest(keys: np.ndarray) -> tuple[int, int, bytes]:
    return len(keys), len(_sampled(keys)), xxhash.xxh3_128_digest(keys.tobytes())


def _saved(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


DIGEST_DDL = "doc_id long, n_shingles long, n_sampled long, set_key binary, n_shared long"


def _digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The digest of each document, and how many of its sampled shingles others hold (or more)."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests: list[tuple] = []

        def keys_of(row: dict) -> np.ndarray:
            keys = shingles(row["text"])
            digests.append((row["doc_id"], _digest(keys)))
            return _sampled(keys)

        yield from meeting.gathered(batches, keys_of, lambda ids, keys: meeting.rows_to_send(ids, keys, parts, 4, False))
        for first in range(0, len(digests), 100_000):
            ids, own = zip(*digests[first:first + 100_000], strict=True)
            yield meeting.note(np.array(ids, np.int64), np.array(list(own), DIGEST))

    def combine(rows: pa.Table) -> pa.Table:
        notes, told = meeting.notes_and_told(rows, DIGEST, 4)
        return pa.table({
            "doc_id": pa.array([i for i, _ in notes], pa.int64()),
            **{c: pa.array([own[c].tobytes() if c == "set_key" else int(own[c]) for _, own in notes])
               for c in DIGEST.names},
            "n_shared": pa.array([len(told.get(i, ())) for i, _ in notes], pa.int64())}) if notes else empty

    empty = to_arrow_schema(T.StructType.fromDDL(DIGEST_DDL)).empty_table()
    sent = docs.where("doc_id is not null").mapInArrow(send, meeting.DDL)
    return meeting.replies(sent, 4, False, parts, DIGEST).groupBy("home").applyInArrow(combine, DIGEST_DDL)


def _in_company(digests: DataFrame) -> DataFrame:
    """Ids of one document for each set that shares enough shingles with other documents to have a link."""
    first = digests.where("n_shingles > 0").groupBy("set_key").agg(F.min_by(
        F.struct("doc_id", "n_shingles", "n_sampled", "n_shared"), "doc_id").alias("d")).select("d.*")
    return first.where(100 * F.col("n_shared") >= 100 * F.col("n_sampled") - (100 - PERCENT) * F.col("n_shingles")).select("doc_id")


class GroupMatrix:
    """The shingle sets of a group as a 0/1 matrix: a row for each member, a column for each shingle of the union."""

    CELLS = 1 << 24  # of the matrix that are held at a time

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.union, columns = np.unique(np.concatenate(sets), return_inverse=True)
        self.members = np.repeat(np.arange(len(sets)), self.sizes), columns

    def linked(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``sets`` link to which member: two arrays of places.

        The overlap with the union bounds that with any member, so sets whose
        bound is too low are not compared at all.
        """
        sizes = np.array([len(s) for s in sets])
        places = [np.minimum(np.searchsorted(self.union, s), len(self.union) - 1) for s in sets]
        places = [p[self.union[p] == s] for p, s in zip(places, sets, strict=True)]
        overlap = np.array([len(p) for p in places])
        opened = np.flatnonzero(_enough(overlap, sizes, self.sizes.min()))
        if not len(opened):
            return opened, opened
        asked = np.repeat(np.arange(len(opened)), overlap[opened]), np.concatenate([places[i] for i in opened])
        common = np.zeros((len(opened), len(self.sizes)), np.int64)
        width = min(len(self.union), max(1, self.CELLS // (len(opened) + len(self.sizes))))
        for first in range(0, len(self.union), width):
            common += (self._cells(asked, len(opened), first, width)
                       @ self._cells(self.members, len(self.sizes), first, width).T).astype(np.int64)
        joint = sizes[opened][:, None] + self.sizes[None] - common
        a, b = np.nonzero(100 * common >= PERCENT * joint)
        return opened[a], b

    @staticmethod
    def _cells(ones: tuple[np.ndarray, np.ndarray], rows: int, first: int, width: int) -> np.ndarray:
        row, column = ones
        inside = (column >= first) & (column < first + width)
        cells = np.zeros((rows, width), np.float32)
        cells[row[inside], column[inside] - first] = 1
        return cells


def sketch(keys: np.ndarray) -> np.ndarray:
    """A bitmap of a set with 2 to 4 bits for each shingle, the place of a shingle being its lowest bits."""
    size = max(64, 1 << (2 * len(keys) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[(keys & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits)


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    """A bitmap shortened to ``size`` bytes, as if it had been made with that size."""
    return np.bitwise_or.reduce(bits.reshape(-1, size), axis=0)


def _union_sketch(rows: pa.Table) -> pa.Table:
    """One bitmap for a group's union, and the sizes of its smallest and largest member."""
    own = [np.frombuffer(s, np.uint8) for s in rows.column("sketch").to_pylist()]
    size = min(map(len, own))
    union = np.bitwise_or.reduce([_folded(s, size) for s in own])
    sizes = rows.column("size").to_pylist()
    return pa.table({"group": rows.column("group")[:1], "nth": rows.column("nth")[:1],
                     "union": pa.array([union.tobytes()], pa.binary()), "least": pa.array([min(sizes)], pa.int64()),
                     "most": pa.array([max(sizes)], pa.int64())})


def _enough(overlap, size, least):
    """Whether a set can link to one of at least ``least`` shingles, given a bound on their overlap."""
    return (100 + PERCENT) * overlap >= PERCENT * (size + np.maximum(least, PERCENT * size // 100))


def _may_link(rows: pa.RecordBatch) -> list:
    """Whether the overlap of a document with a group's union can be large enough.

    Each bit of the document that the union lacks stands for a shingle at least
    that no member has.
    """
    out = []
    columns = (rows.column(c).to_pylist() for c in ("size", "least", "most", "sketch", "union"))
    for n, least, most, own, union in zip(*columns, strict=True):
        own, union = np.frombuffer(own, np.uint8), np.frombuffer(union, np.uint8)
        size = min(len(own), len(union))
        missing = int(np.bitwise_count(_folded(own, size) & ~_folded(union, size)).sum())
        out.append(bool(_enough(n - missing, n, least)) and 100 * most >= PERCENT * n)
    return [out]


def _sets_of(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]


def _link_within(rows: pa.Table) -> pa.Table:
    """Each member of a group with the smallest member that links lead to."""
    ids = rows.column("doc_id").to_numpy()
    order = np.argsort(ids)
    sets = _sets_of(rows)
    sets = [sets[i] for i in order]
    root = smallest_linked(len(ids), *GroupMatrix(sets).linked(sets))
    return pa.table({"doc_id": pa.array(ids[order]), "root": pa.array(ids[order][root])})


def _link_across(rows: pa.Table) -> pa.Table:
    """Documents that ask a group, and its members, each with the smallest one that links lead to."""
    asks = rows.column("asks").to_numpy(zero_copy_only=False)
    ids, sets = rows.column("doc_id").to_numpy(), _sets_of(rows)
    members, others = np.flatnonzero(~asks), np.flatnonzero(asks)
    a, b = GroupMatrix([sets[i] for i in members]).linked([sets[i] for i in others])
    order, place = np.unique(ids, return_inverse=True)  # a document may ask its own group
    root = smallest_linked(len(order), place[others[a]], place[members[b]])
    return pa.table({"doc_id": pa.array(order), "root": pa.array(order[root])})


#: Members of a group at most.
GROUP = 64
#: Times that groups are formed anew before the rest is compared across groups.
ROUNDS = 4


def _grouped_links(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Links found within groups of similar documents, as ``doc_id, root``."""
    links, left = None, sets.select("doc_id", "signature")
    for nth in range(ROUNDS):
        keyed = left.select("doc_id", F.get("signature", F.lit(nth)).alias("key"))
        sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / GROUP).alias("n_groups"), F.count("*").alias("n")).where("n > 1")
        dealt = keyed.join(sizes, "key").select("doc_id", "key", F.pmod(F.xxhash64("doc_id", F.lit(nth)), "n_groups").alias("nth"))
        found = _saved(spark, dealt.join(sets.select("doc_id", "shingles"), "doc_id").groupBy("key", "nth").applyInArrow(
            _link_within, "doc_id long, root long").where("doc_id != root"), "group-links")
        links = found if links is None else links.unionByName(found)
        left = _saved(spark, left.join(found, "doc_id", "left_anti"), "group-leaders")
    return links


#: Numbers that shingles are counted under; shingles that share one count as if they were one.
COUNTERS = 1 << 18


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(20) & np.uint64(COUNTERS - 1)).astype(np.int64)


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """About how many sets hold each shingle, in ``COUNTERS`` counters whatever the size of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for keys in batch.column("shingles").to_pylist():
                np.add.at(held, _places(np.frombuffer(keys, np.uint64)), 1)
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], ["place", "n"])

    held = np.zeros(COUNTERS, np.int64)
    for r in sets.select("shingles").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        held[r.place] = r.n
    return held


def _with_first(sets: DataFrame) -> DataFrame:
    """``doc_id, size, first``: the first shingles of each set, rarest first and then by number.

    Any fixed order finds all links; this one keeps passages that many documents
    hold from leading to all of them.
    """
    common = sets.sparkSession.sparkContext.broadcast(_common_shingles(sets))

    def first(rows: pa.RecordBatch) -> list:
        out = []
        for own in rows.column("shingles").to_pylist():
            keys = np.frombuffer(own, np.uint64)
            order = np.lexsort((keys, common.value[_places(keys)]))
            out.append(keys[order[:len(keys) - -(-PERCENT * len(keys) // 100) + 1]].astype(np.int64))
        return [out]

    return append_columns(sets.select("doc_id", "size", "shingles"), "first array<long>", first, "shingles").drop("shingles")


def _links_across(spark: SparkSession, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between documents of different classes, enough to connect all classes that have one.

    Two sets that link share one of their first shingles in a fixed order, as few
    as the similarity leaves room for.  The document of the smaller class asks the
    group of the other one, once for all of its members.
    """
    sizes = classes.groupBy("class").agg(F.count("*").alias("n"))
    band = F.floor(F.log("size") / math.log(100 / PERCENT))  # only sets of like size can link
    keyed = sets.select("doc_id", F.xxhash64(F.get("signature", F.lit(0)), band).alias("group"))
    groups = keyed.groupBy("group").agg(F.ceil(F.count("*") / GROUP).alias("chunks"))
    placed = _saved(spark, classes.join(sizes, "class").join(keyed.join(groups, "group"), "doc_id").select(
        "doc_id", F.struct("n", "class").alias("class"), "group", F.pmod(F.xxhash64("doc_id"), "chunks").alias("nth")), "placed")
    first = _saved(spark, _with_first(sets).select("doc_id", "size", F.explode("first").alias("key")).join(placed, "doc_id"), "first-shingles")
    # only shingles that lead to other classes matter
    held_by = F.bit_xor(F.xxhash64("doc_id")).alias("by"), F.sum(F.xxhash64("doc_id", F.lit(1)) % (1 << 40)).alias("sum")
    several = first.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most"), *held_by).where("least != most")
    # shingles that the same documents hold, such as those of one passage, lead to the same groups
    several = several.groupBy("by", "sum").agg(F.min("key").alias("key"), F.first("least").alias("least"), F.first("most").alias("most"))
    asking = first.join(several, "key").where("class != most").select("doc_id", "size", F.col("class").alias("own"), "key")
    offers = first.join(several, "key").where("class != least").groupBy("key", "group", "nth").agg(
        F.max("class").alias("class"), F.min("size").alias("least"), F.max("size").alias("most"))
    like_size = (100 * F.col("most") >= PERCENT * F.col("size")) & (PERCENT * F.col("least") <= 100 * F.col("size"))
    pairs = asking.join(offers, "key").where(like_size & F.expr("own < class")).select("doc_id", "group", "nth").distinct()
    unions = placed.join(sets.select("doc_id", "sketch", "size"), "doc_id").groupBy("group", "nth").applyInArrow(
        _union_sketch, "group long, nth long, union binary, least long, most long")
    known = pairs.join(unions, ["group", "nth"]).join(sets.select("doc_id", "sketch", "size"), "doc_id")
    asked = _saved(spark, append_columns(known, "may_link boolean", _may_link, "sketch").where("may_link")
                   .select("doc_id", "group", "nth"), "asked-groups")
    # a group with very many questions is opened by several tasks
    tasks = asked.groupBy("group", "nth").agg(F.ceil(F.count("*") / (8 * GROUP)).cast("int").alias("tasks"))
    questions = asked.join(tasks, ["group", "nth"]).select(
        "doc_id", "group", "nth", F.pmod(F.xxhash64("doc_id"), "tasks").cast("int").alias("task"), F.lit(True).alias("asks"))
    members = placed.join(tasks, ["group", "nth"]).select(
        "doc_id", "group", "nth", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(False).alias("asks"))
    rows = questions.unionByName(members).join(sets.select("doc_id", "shingles"), "doc_id")
    return rows.groupBy("group", "nth", "task").applyInArrow(_link_across, "doc_id long, root long").where("doc_id != root")


def _set_rows(rows: pa.RecordBatch) -> list:
    """Each text's set, a bitmap of it, and its min-hashes for the rounds."""
    out, seeds = [], np.arange(1, ROUNDS + 1, dtype=np.uint64) * FACTOR
    for text in rows.column("text").to_pylist():
        keys = shingles(text)
        signature = [int(mixed(keys ^ seed).min().astype(np.int64)) for seed in seeds]
        out.append((len(keys), keys.tobytes(), sketch(keys).tobytes(), signature))
    return [list(x) for x in zip(*out, strict=True)]


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    The component is the smallest id that links lead to, the document's own included.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    digests = _saved(spark, _digests(spark, docs), "shingle-digests")
    company = _in_company(digests).hint("shuffle_hash")
    sets = _saved(spark, append_columns(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).join(company, "doc_id"), "size long, shingles binary, sketch binary, signature array<long>", _set_rows)
                  .drop("text").dropDuplicates(["doc_id"]), "shingle-sets")
    links = _grouped_links(spark, sets)
    classes = connected_components(spark, links)
    classes = _saved(spark, sets.select("doc_id").join(classes.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class")), "classes")
    # minima are taken before the shuffle, so a text with very many copies meets in no task
    first = digests.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("root"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(first, "set_key").select("doc_id", "root")
    across = _links_across(spark, sets, classes)
    components = connected_components(spark, links.unionByName(across).unionByName(copies.where("doc_id != root")))
    without_id = append_columns(docs.where("doc_id is null"), "n_shingles long", lambda rows: [
        [len(shingles(text)) for text in rows.column("text").to_pylist()]])
    return digests.join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).unionByName(
        without_id.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
