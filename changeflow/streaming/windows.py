"""Streaming cart-add unique users per 10-second window, correct under late arrival.

The users seen per window are streaming state (a de-duplication on window start
and user id, with no watermark so nothing is ever dropped as late), and the
per-window count is a streaming aggregation in update mode.  Each batch upserts
the windows it changed: the rows go to the batch's folder and readers keep, per
window start, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.envelope import parse_envelopes, row_changes
from changeflow.sinks.batch_store import BatchStore
from changeflow.streaming.runner import drain

WINDOW = "10 seconds"
WINDOW_SCHEMA = T.StructType([
    T.StructField("stt", T.TimestampType()), T.StructField("edt", T.TimestampType()),
    T.StructField("cur_date", T.DateType()), T.StructField("cart_add_uu_ct", T.LongType())])


def latest_per_window(df: DataFrame) -> DataFrame:
    """Per window start, the row written by the latest batch (counts only grow)."""
    latest = df.groupBy("stt").agg(
        F.max_by(F.struct("edt", "cur_date", "cart_add_uu_ct"), "batch_id").alias("_r"))
    return latest.select("stt", "_r.edt", "_r.cur_date", "_r.cart_add_uu_ct")


def window_store(spark: SparkSession, root: str) -> BatchStore:
    """The window table as per-batch folders read through :func:`latest_per_window`."""
    return BatchStore(spark, root, WINDOW_SCHEMA, latest_per_window)


def window_user_counts(stream: DataFrame) -> DataFrame:
    """Streaming distinct users per window: state holds each (window, user) once."""
    ch = row_changes(parse_envelopes(stream), ("c",)).where(F.col("tbl") == "cart_info")
    users = ch.select(F.window("source_ts", WINDOW)["start"].alias("stt"),
                      F.try_element_at(F.col("after"), F.lit("user_id")).alias("user_id"))
    users = users.where(F.col("user_id").isNotNull()).dropDuplicates(["stt", "user_id"])
    return users.groupBy("stt").agg(F.count(F.lit(1)).alias("cart_add_uu_ct"))


def run_cart_window_stream(stream: DataFrame, store_root: str, checkpoint: str) -> BatchStore:
    """Drain the change stream into the window table, upserting each batch's changed windows."""
    store = window_store(stream.sparkSession, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("stt", (F.col("stt") + F.expr(f"INTERVAL {WINDOW}")).alias("edt"),
                            F.to_date("stt").alias("cur_date"),
                            F.col("cart_add_uu_ct").cast("bigint"))
        store.write_batch(rows, batch_id)

    drain(window_user_counts(stream), handle, checkpoint, output_mode="update")
    return store


def read_windows(spark: SparkSession, store_root: str) -> DataFrame:
    """The window table as readers see it."""
    return window_store(spark, store_root).read()
