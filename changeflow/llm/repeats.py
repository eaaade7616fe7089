"""Remove passages that an earlier document holds already.

A passage counts from ``window`` words on.  To find the few repeated windows
without shuffling all of them, texts are recompressed: runs of one word, then
pairs of neighbouring symbols, get names that depend on their content alone, so
equal passages are cut alike everywhere except near their ends.  Every repeated
window thus holds the start of a high-level symbol at the same place in both
documents.

1. Documents compare the few words that follow each such start.
2. Only around shared starts, whole windows are compared exactly, and windows of
   a document with a smaller id are removed from later ones.

Windows are judged on the input, not on what is left.  Null and empty texts have
no words.  Rows without an id are left as they are and remove nothing; repeated
rows with one id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from changeflow.llm import meeting
from changeflow.llm.wordhash import FACTOR, mixed, run_keys, split_words, word_numbers

#: Column that says where a document's answers go.
HOME = "_home"
ROUNDS = 2
#: Latest place in a window, counted in words, of the first symbol start that both copies share.
LATEST_START = 5


def symbol_starts(numbers: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Places where high-level symbols begin, and all places next to an equal word.

    First each run of one word becomes a symbol.  In each round every symbol is a
    left or a right one by a bit of its name, and each left one followed by a
    right one is joined with it under a new name.
    """
    if not len(numbers):
        return np.zeros(0, np.int64)
    same = numbers[1:] == numbers[:-1]
    starts = np.flatnonzero(np.append(True, ~same))
    names = mixed(numbers[starts] + np.diff(np.append(starts, len(numbers))).astype(np.uint64) * FACTOR)
    for level in range(rounds):
        right = (names >> np.uint64(7 + level)) & np.uint64(1) == 1
        joined = np.flatnonzero(~right[:-1] & right[1:])
        names[joined] = mixed(names[joined] * FACTOR + names[joined + 1])
        kept = np.ones(len(names), bool)
        kept[joined + 1] = False
        names, starts = names[kept], starts[kept]
    chosen = np.zeros(len(numbers), bool)
    chosen[starts] = True
    chosen[1:] |= same
    chosen[:-1] |= same
    return np.flatnonzero(chosen)


def _start_keys(numbers: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol starts with enough words behind them, and the keys of those words."""
    size = window - LATEST_START
    starts = symbol_starts(numbers)
    starts = starts[starts + size <= len(numbers)]
    return starts, run_keys(numbers, starts, size)


def _windows_near(numbers: np.ndarray, shared: np.ndarray, window: int, parts: int) -> np.ndarray:
    """Keys of the windows around a document's shared symbol starts."""
    starts, keys = _start_keys(numbers, window)
    near = starts[np.isin(meeting.comparable(keys, parts, 4), shared)]
    steps = np.zeros(len(numbers) + 2, np.int64)
    np.add.at(steps, np.maximum(near - LATEST_START, 0), 1)
    np.add.at(steps, near + 1, -1)
    windows = np.flatnonzero(np.cumsum(steps)[:max(0, len(numbers) - window + 1)])
    return run_keys(numbers, windows, window)


def without_repeats(text: str | None, repeats: np.ndarray | None, window: int) -> tuple[int, int, str]:
    """Words of a text, words in windows whose keys are among ``repeats``, and the other words joined by spaces."""
    words = split_words(text)
    if repeats is None:
        return len(words), 0, b" ".join(words).decode()
    numbers = word_numbers(words)
    starts = np.flatnonzero(np.isin(run_keys(numbers, np.arange(len(words) - window + 1), window), repeats))
    covered = np.zeros(len(words) + 1, np.int64)
    covered[starts] += 1
    covered[starts + window] -= 1
    kept = list(compress(words, (np.cumsum(covered)[:-1] == 0).tolist()))
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by spaces.

    ``window`` is the least length of a repeated passage in words, 9 or more.
    Existing columns of these names are replaced.
    """
    if window < LATEST_START + 4:
        raise ValueError("window must be at least 9 words")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    homes = parts

    def send_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return meeting.gathered(
            batches, lambda row: _start_keys(word_numbers(split_words(row["text"])), window)[1],
            lambda ids, keys: meeting.rows_to_send(ids, keys, parts, 4, later_only=False))

    def send_windows(own: pa.Table, answers: pa.Table) -> pa.Table:
        shared = meeting.told_keys(answers, 4)

        def keys_of(row: dict) -> np.ndarray:
            if row["doc_id"] not in shared:
                return np.zeros(0, np.uint64)
            return _windows_near(word_numbers(split_words(row["text"])), shared[row["doc_id"]], window, parts)

        return pa.Table.from_batches(meeting.gathered(
            own.to_batches(), keys_of, lambda ids, keys: meeting.rows_to_send(ids, keys, parts, 8, later_only=True)),
            meeting.SCHEMA)

    def cut(own: pa.Table, answers: pa.Table) -> pa.Table:
        repeats = meeting.told_keys(answers, 8)
        results = [without_repeats(text, repeats.get(doc_id), window) for doc_id, text in zip(
            own.column("doc_id").to_pylist(), own.column("text").to_pylist(), strict=True)]
        added = [pa.array(v, t) for v, t in zip(zip(*results, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=False)]
        return pa.table([own.column(c) for c in kept] + added, kept + names) if results else empty

    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    names = ["n_words", "n_removed", "kept_text"]
    kept = [c for c in docs.columns if c not in names]
    schema = T.StructType([docs.schema[c] for c in kept]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    empty = to_arrow_schema(schema).empty_table()
    # both passes below use one and the same shuffle of the texts
    at_home = docs.select(*kept, meeting.home_of("doc_id", "text", homes).alias(HOME)).groupBy(HOME)
    starts = meeting.replies(docs.select("doc_id", "text").mapInArrow(send_starts, meeting.DDL), 4, False, homes)
    windows = meeting.replies(at_home.cogroup(starts.groupBy("home")).applyInArrow(send_windows, meeting.DDL), 8, True, homes)
    return at_home.cogroup(windows.groupBy("home")).applyInArrow(cut, schema)
