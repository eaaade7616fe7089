"""Global row numbers without funnelling rows through one task.

``Window.orderBy`` without a partition moves every row into a single partition.
Instead the rows are range-partitioned by a sort, each partition counts its rows,
the (tiny) per-partition counts are prefix-summed, and every row adds its
partition's offset to its index inside the partition.  The sorted data is
checkpointed first so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number",
                      start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the given total order."""
    checkpoint_root(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    stable = sorted_df.checkpoint(eager=True)
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    numbered = stable.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in stable.columns if c not in ("_part", "_idx")],
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + F.lit(start)).alias(name))
