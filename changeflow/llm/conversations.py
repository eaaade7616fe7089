"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation has no turns, or an optional system turn and then user and
assistant turns in turn, ending with the assistant.  Blank turns and turns equal to
an earlier one must be deleted; turns that end without ``.``, ``!`` or ``?`` cost
extra where they stay.  Edits are keeping a turn, giving it the role of user or
assistant, deleting it, and inserting an empty turn.

An iterative-deepening A* search finds the edits: it goes depth first through the
edits in the order of their initials (D, I, K, R), under a cost bound that grows
until a path fits, and remembers the states that failed.  The first accepted path
is the answer, so ties go to the audit text that sorts first.

Long conversations are searched in pages of bounded size.  For a page the search
runs between all roles that can stand before it and at its end; a short pass over
these costs chooses the roles between pages.  The result is that of a search over
the whole conversation, as a page's edits end with its last turn.

Turns are ordered by ``turn``, nulls first, then by role and text.  Null roles and
texts count as empty; a turn with an empty role changes nothing when it is kept.
Repeated rows are turns that repeat.  Rows without a ``conv_id`` are one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import fresh_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: The last role of what is kept so far: none, system, user, assistant.
STATES = ("", "s", "u", "a")
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Which initial may follow which state.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
WORD = re.compile(r"[^\x20\x09-\x0D]")
PAGE = 32


def _added(state: str) -> str:
    """The role, of user and assistant, that may follow a state."""
    return NEXT[state][-1]


def _edits(turn: str | None, state: str) -> Iterator[tuple[str, int, str, int]]:
    """``(initial, cost, new state, turns used)`` of each edit before ``turn``, in ASCII order.

    A turn is the initial of its role, followed by ``-`` if it is truncated; None
    stands for the end.
    """
    extra = TRUNCATED if turn and turn[-1] == "-" else 0
    if turn is not None:
        yield "D", DELETE, state, 1
    yield "I", INSERT, _added(state), 0
    if turn is not None:
        role = turn.rstrip("-")
        if not role:
            yield "K", KEEP + extra, state, 1
        elif role in NEXT[state]:
            yield "K", KEEP + extra, role, 1
        yield "R", REROLE + extra, _added(state), 1


@lru_cache(maxsize=100_000)
def _least_costs(turns: tuple[str, ...], early: str | None) -> list[dict[str, int]]:
    """The least cost from each turn on, by the state before it, if user or assistant may come last.

    This is what the search expects of a state: never more than the true cost, as
    the wanted end can only add to it.  ``early`` is an end before the first user turn,
    which leaves nothing else to keep.
    """
    least = [{state: 0 if early in (None, state) else 1 << 30 for state in STATES}]
    for turn in reversed(turns):
        after, here = least[-1], dict.fromkeys(STATES, 1 << 30)
        for state in STATES:
            for letter, cost, new, _ in _edits(turn, state):
                if letter != "I":
                    here[state] = min(here[state], cost + after[new])
        for _ in range(2):  # before at most two inserted turns
            here = {state: min(least_cost, INSERT + here[_added(state)]) for state, least_cost in here.items()}
        least.append(here)
    return least[::-1]


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: tuple[str, ...], start: str, end: str, closed: bool) -> tuple[int, str]:
    """Cost and initials of the edits that lead from one state to another.

    Edits end with the last turn, or may insert more where the conversation is
    ``closed``.  Where no edits lead to the end, the cost is -1.
    """
    if end == "" != start or end == "s" != start and (start or not any(turn[0:1] == "s" for turn in turns)) \
            or start != end and not turns and not closed:
        return -1, ""
    least = _least_costs(turns, end if end in ("", "s") else None)
    bound = least[0][start]
    while True:
        failed: dict[tuple[int, str], int] = {}  # what was left of the bound when a state last failed
        beyond = []  # costs of the paths that were given up
        path = _search(turns, start, end, closed, bound, least, failed, beyond)
        if path is not None:
            return bound, path
        bound += min(beyond)


def _search(turns, start, end, closed, bound, least, failed, beyond) -> str | None:
    """The first path in ASCII order that costs at most ``bound``; the depth-first stack is explicit."""
    stack = [(0, start, bound, _open(turns, 0, start, closed))]
    letters: list[str] = []
    if not turns and start == end:
        return ""
    while stack:
        at, state, left, edits = stack[-1]
        for letter, cost, new, used in edits:
            after, rest = at + used, left - cost
            if rest < least[after][new]:
                beyond.append(least[after][new] - rest)
            elif failed.get((after, new), -1) < rest:
                letters.append(letter)
                if after == len(turns) and new == end:
                    return "".join(letters)
                stack.append((after, new, rest, _open(turns, after, new, closed)))
                break
        else:
            failed[at, state] = left
            stack.pop()
            if letters:
                letters.pop()
    return None


def _open(turns, at, state, closed) -> Iterator[tuple[str, int, str, int]]:
    if at < len(turns):
        return _edits(turns[at], state)
    return _edits(None, state) if closed else iter(())


def replay(turns: list[str], start: str, path: str) -> list[tuple[str, int | None, str]]:
    """The turns that a path leaves: ``(edit, place of the turn, new role)``; inserted ones have no place."""
    out, at, state = [], 0, start
    for letter in path:
        if letter != "D":
            role = turns[at].rstrip("-") if letter == "K" else _added(state)
            state = role or state
            out.append((letter, None if letter == "I" else at, ROLES.get(role, "") if letter != "K" else ""))
        at += letter != "I"
    return out


PAGE_DDL = ("conv_id long, page long, roles array<string>, texts array<string>, live array<int>, deletes array<int>, "
            "codes array<string>, blank long, duplicate long, truncated long, illegal long, turns long, "
            "first_turn long, last_turn long, first_role string, last_role string")
SOUND = {"su", "ua", "au"}


def _page_row(rows: list[dict], page: int) -> dict:
    """One page of a conversation: its texts, faults, and the turns that may stay as codes for the search.

    ``deletes`` says how many turns to delete before the first of ``codes`` and after each.
    """
    live, codes, deletes, faults, illegal, before = [], [], [0], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    for i, row in enumerate(rows):
        seen = WORD.findall(row["text"])
        copies, initial = row["copies"], row["role"][:1]
        if not seen:
            faults["blank"] += copies
        else:
            faults["duplicate"] += copies - (not row["seen"])
        if seen and not row["seen"]:
            cut = seen[-1] not in ".!?"
            faults["truncated"] += cut
            live.append(i)
            codes.append(initial + "-" * cut)
            deletes.append(copies - 1)
        else:
            deletes[-1] += copies
        illegal += (before is not None and before + initial not in SOUND) + (copies - 1) * (2 * initial not in SOUND)
        before = initial
    turns = [row["turn"] for row in rows if row["turn"] is not None]
    return {"conv_id": rows[0]["conv_id"], "page": page, "roles": [r["role"] for r in rows], "texts": [r["text"] for r in rows],
            "live": live, "deletes": deletes, "codes": codes, **faults, "illegal": illegal, "turns": len(set(turns)),
            "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
            "first_role": rows[0]["role"][:1], "last_role": before}


def _pages(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, in rows of at most ``PAGE`` different ones."""
    from pyspark import TaskContext
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(T.StructType.fromDDL(PAGE_DDL))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, rows, done = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and (len(rows) == PAGE or row["conv_id"] != rows[0]["conv_id"]):
                    done.append(_page_row(rows, page))
                    page, rows = page + 1, []
                rows.append(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if rows:
            yield pa.RecordBatch.from_pylist([_page_row(rows, page)], schema)

    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = own.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies"))
    rows = rows.withColumns({"at": F.struct(F.col("turn").isNotNull().alias("known"), "turn"), "said": F.xxhash64("role", "text"),
                             "said_too": F.crc32(F.concat_ws("\n", "role", "text").cast("binary"))})
    said = ["conv_id", "said", "said_too"]
    first = rows.groupBy(*said).agg(F.min("at").alias("first_at")).withColumnsRenamed({c: f"first_{c}" for c in said})
    match = F.expr("conv_id <=> first_conv_id and said = first_said and said_too = first_said_too")
    marked = rows.join(first, match).select("conv_id", "turn", "role", "text", "copies", (F.col("at") > F.col("first_at")).alias("seen"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = marked.repartitionByRange(parts, "conv_id", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    path = fresh_dir(spark, "conversation-pages")
    ordered.mapInArrow(cut, PAGE_DDL).write.parquet(path)
    return spark.read.parquet(path)


def _ways(codes: list[str], last: bool) -> dict[tuple[str, str], tuple[int, str]]:
    """Cost and initials between all states before a page and at its end."""
    found = {(a, b): cheapest_edits(tuple(codes), a, b, last) for a in STATES for b in (ENDS if last else STATES)}
    return {k: way for k, way in found.items() if way[0] >= 0}


def _chosen(pages: list[dict]) -> list[tuple[str, str, int]]:
    """State before each page of a conversation, the edits of its live turns, and their cost."""
    ways = [_ways(page["codes"], page is pages[-1]) if len(pages) > 1 else
            {("", b): cheapest_edits(tuple(page["codes"]), "", b, True) for b in ENDS} for page in pages]
    to_go = [dict.fromkeys(ENDS, 0)]
    for own in reversed(ways):
        least: dict[str, int] = {}
        for (a, b), (cost, _) in own.items():
            if b in to_go[-1]:
                least[a] = min(least.get(a, 1 << 60), cost + to_go[-1][b])
        to_go.append(least)
    out, state = [], ""
    for page, own, here, after in zip(pages, ways, to_go[:0:-1], to_go[-2::-1], strict=True):
        fits = [(_with_deletes(path, page["deletes"]), b, cost) for (a, b), (cost, path) in own.items()
                if a == state and b in after and 0 <= cost and cost + after[b] == here[state]]
        path, new, cost = min(fits)
        out.append((state, path, cost + DELETE * sum(page["deletes"])))
        state = new
    return out


def _with_deletes(path: str, deletes: list[int]) -> str:
    """Edits with those of the turns that must go, which come as early as they can."""
    out, n = ["D" * deletes[0]], 0
    for letter in path:
        n += letter != "I"
        out.append(letter + ("D" * deletes[n] if letter != "I" else ""))
    return "".join(out)


CHOICE_DDL = "conv_id long, page long, start string, audit string, cost long, gap_turns long, seam long"


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the edits of each page; rows come by conversation and page."""
    def chosen(pages: list[dict]) -> Iterator[tuple]:
        before = None
        for page, (start, audit, cost) in zip(pages, _chosen(pages), strict=True):
            joined = before is not None
            repeats = joined and page["first_turn"] is not None and page["first_turn"] == before["last_turn"]
            seam = joined and before["last_role"] + page["first_role"] not in SOUND
            yield page["conv_id"], page["page"], start, audit, cost, page["turns"] - repeats, int(seam)
            before = page

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          [c.split()[0] for c in CHOICE_DDL.split(", ")])

    pages, done = [], []
    for rows in batches:
        for page in rows.to_pylist():
            if pages and page["conv_id"] != pages[0]["conv_id"]:
                done += chosen(pages)
                pages = []
            pages.append(page)
        if done:
            yield batch(done)
            done = []
    if pages:
        yield batch(list(chosen(pages)))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the chosen edits to the roles and texts of each page."""
    for batch in batches:
        roles, texts = [], []
        for row in batch.to_pylist():
            own = _turns_left(row)
            roles.append([role for role, _ in own])
            texts.append([text for _, text in own])
        kept = [c for c in batch.schema.names if c not in ("roles", "texts", "codes", "live", "deletes", "start")]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(x, pa.list_(pa.string())) for x in (roles, texts)],
                                         [*kept, "roles", "texts"])


def _turns_left(row: dict) -> list[tuple[str, str]]:
    codes, n, path = row["codes"], 0, []
    skip = row["deletes"][0]
    for letter in row["audit"]:  # leave out the deletions of turns that the search did not see
        if letter == "D" and skip:
            skip -= 1
            continue
        path.append(letter)
        if letter != "I":
            n += 1
            skip = row["deletes"][n]
    places = row["live"]
    return [(role or row["roles"][places[at]], "" if at is None else row["texts"][places[at]])
            for _, at, role in replay(codes, row["start"], "".join(path))]


FAULTS = ("blank", "duplicate", "truncated", "illegal")


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repaired conversations from ``turns`` (``conv_id, turn, role, text``), a row for each page of one.

    ``conv_id, page`` order the rows; ``roles, texts`` are the turns after repair,
    ``audit`` the initials of the edits and ``cost`` their cost.  The other columns
    count faults and turn numbers, for ``conversation_reports``.
    """
    pages = _pages(spark, turns)
    facts = pages.drop("roles", "texts", "live")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = facts.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "page").mapInArrow(_choose, CHOICE_DDL)
    both = pages.join(chosen.drop("conv_id"), "page")
    names = [c for c in both.columns if c not in ("roles", "texts", "codes", "live", "deletes", "start")]
    ddl = ", ".join(f"{c} {both.schema[c].dataType.simpleString()}" for c in names)
    path = fresh_dir(spark, "repaired-conversations")
    both.mapInArrow(_repaired, f"{ddl}, roles array<string>, texts array<string>").write.parquet(path)
    return spark.read.parquet(path)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers, faults before the repair, its cost and audit."""
    pages = F.array_sort(F.collect_list(F.struct("page", "audit")))
    span = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("gap_turns")
    return repaired.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *[F.sum(c).alias(c) for c in FAULTS[:3]],
        (F.sum("illegal") + F.sum("seam")).alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(pages, lambda p: p["audit"]), "").alias("audit"))


def text_digests(spark: SparkSession, repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of a conversation's ``role:text`` lines.

    A digest needs its text in order, so one task reads a conversation; it holds a page at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, empty = None, None, True
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != own:
                    if digest is not None:
                        done.append((own, digest.hexdigest()))
                    own, digest, empty = row["conv_id"], hashlib.sha256(), True
                for role, text in zip(row["roles"], row["texts"], strict=True):
                    digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            if done:
                yield _digest_batch(done)
                done = []
        if digest is not None:
            yield _digest_batch([(own, digest.hexdigest())])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = repaired.select("conv_id", "page", "roles", "texts").repartition(parts, "conv_id").sortWithinPartitions("conv_id", "page")
    return ordered.mapInArrow(run, "conv_id long, repaired_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
