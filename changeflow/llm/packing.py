"""Pack tokenized documents into fixed-size training sequences with little padding.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit;
then its smallest piece gives way to two unpacked pieces that fill the widened
gap more tightly.  The choice depends on lengths alone, and there are at most
``capacity`` different ones, so the driver packs the histogram of lengths, a
whole run of equally filled sequences at a time, and Spark hands the places to
the pieces by their rank among pieces of the same length.

A null or empty text is a document of the end token alone.  Repeated rows are
packed once for each row; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.arrow import slices
from changeflow.llm.pieces import piece_encoder
from changeflow.session import fresh_dir


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what exceeds ``capacity`` into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer, False), end_id.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                rows = []
                ids = encoder.encode(part.column("text").to_pylist())
                for doc_id, own in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                    own += end
                    for piece, start in enumerate(range(0, len(own), 4 * capacity)):
                        cut = own[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(cut) // 4, crc32(cut)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Lengths:
    """Unpacked pieces by length."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self.sorted = sorted(counts)

    def longest(self, gap: int, used: dict[int, int]) -> int:
        """The longest length up to ``gap`` with a piece that is not in ``used``; 0 if there is none."""
        i = bisect_right(self.sorted, gap)
        while i:
            i -= 1
            if self.left[self.sorted[i]] > used.get(self.sorted[i], 0):
                return self.sorted[i]
        return 0

    def best_two(self, gap: int, used: dict[int, int]) -> tuple[int, int]:
        """Two unpacked lengths with the largest sum up to ``gap``; zeros if there are none."""
        free = np.array([x for x in self.sorted[:bisect_right(self.sorted, gap - 1)]
                         if self.left[x] > used.get(x, 0)], np.int64)
        if not len(free):
            return 0, 0
        other = np.searchsorted(free, gap - free, side="right") - 1
        sums = np.where(other >= 0, free + free[other], 0)
        for i in np.argsort(-sums, kind="stable"):
            a, b = int(free[i]), int(free[other[i]])
            if not sums[i]:
                break
            if a != b or self.left[a] > used.get(a, 0) + 1:
                return a, b
        return 0, 0

    def take(self, used: dict[int, int]) -> int:
        """Pack as many sequences filled with ``used`` as there are pieces for; returns how many."""
        times = min(self.left[x] // k for x, k in used.items())
        for x, k in used.items():
            self.left[x] -= k * times
            if not self.left[x]:
                del self.left[x]
                del self.sorted[bisect_right(self.sorted, x) - 1]
        return times


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings ``(sequences, {length: pieces in each})`` that use up ``counts``."""
    lengths, fillings = _Lengths(counts), []
    while lengths.sorted:
        used: dict[int, int] = {}
        gap = capacity
        while x := lengths.longest(gap, used):
            used[x] = used.get(x, 0) + 1
            gap -= x
        while gap:
            smallest = min(used)
            a, b = lengths.best_two(gap + smallest, used)
            if a + b <= smallest:
                break
            gap += smallest - a - b
            used[smallest] -= 1
            if not used[smallest]:
                del used[smallest]
            for x in (a, b):
                used[x] = used.get(x, 0) + 1
        fillings.append((lengths.take(used), used))
    return fillings


def _places(fillings: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows ``length, first rank, sequences, first sequence, offset``, sorted by length and rank."""
    rows, ranks, sequence = [], {}, 0
    for times, used in fillings:
        offset = 0
        for length, copies in sorted(used.items(), reverse=True):
            rows.append((length, ranks.get(length, 0), times, sequence, offset))
            ranks[length] = ranks.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def ranked_by_length(pieces: DataFrame, buckets: int) -> DataFrame:
    """``pieces`` with ``rank``, a gapless number from 0 among the pieces of one length.

    Pieces of one length are numbered in ``buckets`` independent parts, whose
    sizes give each part its first number, so a frequent length is no bottleneck.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return (dealt.withColumn("rank", F.row_number().over(own) - 1)
            .join(firsts, ["length", "bucket"])
            .withColumn("rank", F.col("rank") + F.col("first")).drop("bucket", "first"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """One row per piece of a document with its sequence and place there.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    path = fresh_dir(spark, "packed-pieces")
    document_pieces(docs, tokenizer, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(_places(fill_sequences(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, times, sequences, offsets = places.value
        keys = lengths << 48 | firsts
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            i = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            copy, nth = np.divmod(rank - firsts[i], times[i])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequences[i] + nth),
                 pa.array(offsets[i] + copy * length)], [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranked_by_length(pieces, buckets).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
