"""Exact nearest-rank percentiles that spill instead of buffering a group in memory.

The nearest-rank p-th percentile of a group is the smallest value with at least
p of the group's values at or below it.  Values are first counted per
(group, value) with a partial aggregation; a running count over each group's
distinct values (a sorted, spillable window) then finds, per percentile, the
first value whose running count reaches p times the group size.  Percentages
are compared in integer arithmetic (``count * 100 >= p * n``) to stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: ``n``, ``max_<value>`` and one column per ``{name: percent}`` (integer percent)."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_group = Window.partitionBy(*group)
    w_run = w_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*group, value, F.sum("_c").over(w_run).alias("_cum"),
                           F.sum("_c").over(w_group).alias("_n"))
    picks = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name)
             for name, p in percents.items()]
    return ranked.groupBy(*group).agg(F.first("_n").alias("n"), *picks,
                                      F.max(value).alias(f"max_{value}"))
