"""Mirror copies of the source tables: the latest change per source table and key.

The mirror keeps the latest change's image, op and position per key, delete
markers included, so merging a later batch by highest position gives the same
result as processing everything at once: an older change arriving late cannot
revive a deleted row.  The reduction is a ``max_by`` with a partial aggregation
before the shuffle, which collapses hot keys inside each input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.images import TEXT_MAP
from changeflow.sinks.batch_store import BatchStore

SEQ = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("file_no", T.LongType()),
                    T.StructField("pos", T.LongType()), T.StructField("row", T.IntegerType())])
MIRROR_SCHEMA = T.StructType([
    T.StructField("tbl", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("image", TEXT_MAP), T.StructField("last_op", T.StringType()),
    T.StructField("file_no", T.LongType()), T.StructField("pos", T.LongType()),
    T.StructField("seq", SEQ)])


def latest_per_key(changes: DataFrame) -> DataFrame:
    """Latest change per (tbl, key) with image (after), op and position; deletes kept as markers."""
    src = changes
    if "last_op" not in src.columns:
        src = src.select("tbl", "key", F.col("after").alias("image"), F.col("op").alias("last_op"),
                         "file_no", "pos", "seq")
    latest = src.groupBy("tbl", "key").agg(
        F.max_by(F.struct("image", "last_op", "file_no", "pos", "seq"), "seq").alias("_l"))
    return latest.select("tbl", "key", *[F.col("_l")[c].alias(c)
                                         for c in ("image", "last_op", "file_no", "pos", "seq")])


def mirror_store(spark: SparkSession, root: str) -> BatchStore:
    """Mirror rows as per-batch folders partitioned by source table, merged by position."""
    return BatchStore(spark, root, MIRROR_SCHEMA, latest_per_key, partition_by=["tbl"])
