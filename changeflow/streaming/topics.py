"""Streaming topic-to-table load and topic profiles.

The load appends each batch's typed rows to the target and its unparsable
messages to a rejects table.  Both are written to the batch's own folder, so a
retried batch is committed once, by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.envelope import MESSAGE_KEY
from changeflow.operators.topics import parse_window_rows
from changeflow.sinks.batch_store import BatchStore
from changeflow.streaming.runner import drain

WINDOW_TOPIC = "dws_cart_add_uu_window"
TARGET_SCHEMA = T.StructType([
    T.StructField("kpartition", T.IntegerType()), T.StructField("koffset", T.LongType()),
    T.StructField("stt", T.TimestampType()), T.StructField("edt", T.TimestampType()),
    T.StructField("cur_date", T.DateType()), T.StructField("cart_add_uu_ct", T.LongType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("value", T.StringType())])


def _append_only(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def target_store(spark: SparkSession, root: str) -> BatchStore:
    """The append-only target table, one folder per batch."""
    return BatchStore(spark, f"{root}/target", TARGET_SCHEMA, _append_only)


def reject_store(spark: SparkSession, root: str) -> BatchStore:
    """Messages that are not JSON objects, with their raw value, one folder per batch."""
    return BatchStore(spark, f"{root}/rejects", REJECT_SCHEMA, _append_only)


def run_topic_load(stream: DataFrame, root: str, checkpoint: str, topic: str = WINDOW_TOPIC) -> None:
    """Consume the window topic and append typed rows; messages sent twice upstream stay twice."""
    spark = stream.sparkSession
    target, rejects = target_store(spark, root), reject_store(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_window_rows(batch.where(F.col("topic") == topic).dropDuplicates(MESSAGE_KEY))
        rows = rows.persist()
        target.write_batch(rows.where("ok"), batch_id)
        rejects.write_batch(rows.where(~F.col("ok")), batch_id)
        rows.unpersist()

    drain(stream, handle, checkpoint)


def read_target(spark: SparkSession, root: str) -> DataFrame:
    """The target table as readers see it."""
    return target_store(spark, root).read()


def run_topic_tap(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Profile a topic stream per topic and partition: counts, offset range, null keys.

    A streaming aggregation keeps the running profile in checkpointed state; in
    complete mode every batch emits the whole profile, which replaces the result
    table, so a replayed batch writes the same table again.
    """
    from changeflow.plans.topics import tap_partitions

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    drain(tap_partitions(stream), handle, checkpoint, output_mode="complete")


def run_cdc_tap(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Profile a change-topic stream per topic, kind, table and op (copies included).

    Same state and output handling as :func:`run_topic_tap`: a complete-mode
    streaming aggregation whose every batch replaces the result table.
    """
    from changeflow.operators.envelope import KIND_CHANGE, KIND_SCHEMA, parse_envelopes
    from changeflow.plans.cdc import tap_counts

    p = parse_envelopes(stream, ())
    classified = p.select("topic", "kind",
                          F.when(F.col("kind").isin(KIND_CHANGE, KIND_SCHEMA), F.col("tbl")).alias("tbl"),
                          F.when(F.col("kind") == KIND_CHANGE, F.col("op")).alias("op"), "ktime")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    drain(tap_counts(classified), handle, checkpoint, output_mode="complete")
