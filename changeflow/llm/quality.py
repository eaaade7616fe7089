"""Quality rules kept as a ledger: every rule is evaluated once, policies are bit masks.

``quality_ledger`` adds the measurements of each text and ``failed_rules``, one
bit for each rule that the text fails.  A policy is a named, versioned set of
rules, so changing what a corpus keeps is a bitwise test on the stored ledger,
and ``rule_ablations`` tells from the same bits what each rule costs.

Null and empty texts measure zero everywhere and fail ``few_words``.  Repeated
rows are measured alike; other columns pass through.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrow import append_columns

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words")


def _rules() -> dict[str, Column]:
    n = F.col("n_words")
    return {
        "few_words": n < 50,
        "repeated_windows": 100 * F.col("n_repeat_words") > 50 * n,
        "symbols": 10 * F.col("n_symbols") > 3 * n,
        "repeated_lines": 100 * F.col("n_dup_lines") > 60 * F.col("n_lines"),
        "short_words": F.col("word_chars") < 2 * n,
        "long_words": F.col("word_chars") > 20 * n,
    }


#: Bit of each rule in ``failed_rules``; a new rule takes the next free bit.
RULE_BITS = {"few_words": 1, "repeated_windows": 2, "symbols": 4, "repeated_lines": 8,
             "short_words": 16, "long_words": 32}

#: Rules that each policy version applies.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "strict": ("few_words", "repeated_windows", "symbols", "repeated_lines", "short_words", "long_words"),
}


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i:i + len(starts)] |= starts
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len((text or "").translate(_NO_WHITE)), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_window_words(words), len(set(words)))


_NO_WHITE = dict.fromkeys(WHITE)


def _measure_slice(rows: pa.RecordBatch) -> list[list[int]]:
    return [list(x) for x in zip(*map(measure, rows.column("text").to_pylist()), strict=True)]


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with its measurements and the bits of the rules that each text fails."""
    measured = append_columns(docs, ", ".join(f"{m} long" for m in MEASURES), _measure_slice)
    bits = [F.when(failed, F.lit(RULE_BITS[name])).otherwise(0) for name, failed in _rules().items()]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits).cast("long"))


def policy_mask(policy: str) -> int:
    return sum(RULE_BITS[name] for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes all rules of ``policy``."""
    return F.col("failed_rules").bitwiseAND(policy_mask(policy)) == 0


def rule_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it rejects."""
    counts = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    mask = policy_mask(policy)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(RULE_BITS[r]).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    one = counts.select("failed_rules", "n", F.explode(rules).alias("r")).select("failed_rules", "n", "r.*")
    return one.groupBy("rule").agg(
        F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed_rules").bitwiseAND(mask) == F.col("bit"), F.col("n")).otherwise(0))
        .alias("n_rejected_only_by_it"))
