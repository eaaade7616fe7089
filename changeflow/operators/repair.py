"""Find the dimension cells that differ from those due, without joining tables that agree.

Both sides are dealt into buckets by row key, and each bucket is reduced to a count and
two hashes that do not depend on the order of its cells.  Only cells of buckets whose
digests differ are joined, so a check of healthy tables shuffles a few numbers a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.dimensions import CELL_COLUMNS, CELL_KEY
from changeflow.operators.joins import MAX_BROADCAST_ROWS, small_side

#: Every list of differing buckets fits the limit of a broadcast.
BUCKETS = 16_384
assert BUCKETS <= MAX_BROADCAST_ROWS


def _bucket() -> Column:
    return F.pmod(F.xxhash64("sink_table", "row_key"), F.lit(BUCKETS)).alias("bucket")


def differing_buckets(present: DataFrame, due: DataFrame) -> DataFrame:
    """Buckets whose cells are not the same on both sides.

    Equal cells cancel out in the two 64-bit hashes, so a bucket that differs is
    overlooked with a chance of about 1 in 2^128.
    """
    def side(cells: DataFrame, sign: int) -> DataFrame:
        return cells.select(_bucket(), F.lit(sign).alias("n"), F.xxhash64(*CELL_COLUMNS).alias("a"),
                            F.xxhash64(F.lit("second"), *CELL_COLUMNS).alias("b"))

    digests = side(present, 1).unionByName(side(due, -1)).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    return digests.where("n <> 0 or a <> 0 or b <> 0").select("bucket")


def cell_edits(present: DataFrame, due: DataFrame) -> DataFrame:
    """What turns the present cells into those due, one row per cell that differs.

    ``put`` carries the family and value due; ``delete`` the present family and no value.
    Both sides hold a cell once, with its value as text.
    """
    differ = small_side(differing_buckets(present, due))

    def opened(cells: DataFrame, name: str) -> DataFrame:
        rows = cells.select(*CELL_COLUMNS, _bucket()).join(differ, "bucket", "left_semi")
        return rows.select(*CELL_KEY, F.struct("family", "value").alias(name))

    both = opened(present, "old").join(opened(due, "new"), CELL_KEY, "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *CELL_KEY, F.when(F.col("new").isNull(), "delete").otherwise("put").alias("action"),
        F.coalesce("new.family", "old.family").alias("family"), F.col("new.value").alias("value"))
