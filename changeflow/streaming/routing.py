"""Live routing from two streams: rule changes and data changes.

The rule stream appends each batch of parsed rule changes to a rule-change
table.  Each data batch reads the rule changes seen so far, folds them onto the
start-up rules into versions with validity ranges, and routes its changes by
the version in force at each change's position.  Because routing compares
positions rather than arrival times, a rule change that arrives late still
governs exactly the changes positioned after it once it has been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.envelope import MESSAGE_KEY, parse_envelopes, row_changes
from changeflow.operators.routing import route_live
from changeflow.operators.rules import (
    RULE_IMAGE, parse_rule_feed, rule_actions, rule_changes, rule_versions,
)
from changeflow.sinks.batch_store import BatchStore
from changeflow.sources.tables import spread_scan
from changeflow.streaming.runner import drain

RULE_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("before", RULE_IMAGE),
    T.StructField("after", RULE_IMAGE), T.StructField("file_no", T.LongType()),
    T.StructField("pos", T.LongType()), T.StructField("row", T.IntegerType())])
ROUTED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("tbl", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("sink_table", T.StringType())])


def _keep(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def _latest_route(df: DataFrame) -> DataFrame:
    """A message routed twice (a repeated batch) keeps the route of its latest batch."""
    latest = df.groupBy(*MESSAGE_KEY).agg(F.max_by(F.struct("tbl", "op", "sink_table"), "batch_id").alias("_r"))
    return latest.select(*MESSAGE_KEY, "_r.tbl", "_r.op", "_r.sink_table")


def rule_store(spark: SparkSession, root: str) -> BatchStore:
    """Parsed rule lines, one folder per rule-stream batch."""
    return BatchStore(spark, f"{root}/rule_lines", RULE_LINE_SCHEMA, _keep)


def routed_store(spark: SparkSession, root: str) -> BatchStore:
    """Routed changes, one folder per data batch."""
    return BatchStore(spark, f"{root}/routed", ROUTED_SCHEMA, _latest_route)


def rule_lines_of(messages: DataFrame) -> DataFrame:
    """Messages of a rule table's change topic as rule lines; the topic has one partition, so offsets number them."""
    return messages.where(F.col("value").isNotNull()).select(F.col("koffset").alias("line_no"), "value")


def run_rule_stream(rule_lines: DataFrame, root: str, checkpoint: str) -> None:
    """Append parsed rule lines (all kinds; only changes are folded) batch by batch."""
    store = rule_store(rule_lines.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(parse_rule_feed(batch), batch_id)

    drain(rule_lines, handle, checkpoint)


def run_routing_stream(changes: DataFrame, start_rules: DataFrame, root: str, checkpoint: str) -> None:
    """Route each data batch by the rule versions known when the batch runs."""
    spark = changes.sparkSession
    rules, routed = rule_store(spark, root), routed_store(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = rules.read()
        versions = rule_versions(rule_actions(start_rules, rule_changes(seen)))
        ch = row_changes(parse_envelopes(spread_scan(batch), ())).select(*MESSAGE_KEY, "tbl", "op", "seq")
        out = route_live(ch.dropDuplicates(MESSAGE_KEY), versions, "left")
        routed.write_batch(out.select(*MESSAGE_KEY, "tbl", "op", "sink_table"), batch_id)

    drain(changes, handle, checkpoint)


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    """Each routed message with the sink table it was sent to."""
    return routed_store(spark, root).read()
