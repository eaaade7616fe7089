"""Whole jobs: dimension sync, audit log, log shipping, topic load, with their side outputs.

Each job writes its outputs under a root folder and returns what a reader of
its main table sees.  Outputs are written with overwrite to fixed paths (or to
per-batch folders), so a rerun after a stop repeats effects instead of
doubling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.dimensions import as_cell_view, cell_writes, hide_before, latest_cells
from changeflow.operators.envelope import KIND_REJECT, KIND_SCHEMA, MESSAGE_KEY, parse_envelopes
from changeflow.operators.logs import growing_file_reads_from, lines_present
from changeflow.operators.joins import small_side
from changeflow.operators.routing import route_live, with_row_key
from changeflow.operators.rules import lifecycle_actions, rule_changes
from changeflow.plans.common import rule_feed, utc, versions
from changeflow.session import fresh_dir
from changeflow.sinks.catalog import apply_lifecycle
from changeflow.sinks.manifest import FileManifest
from changeflow.sinks.tables import read_table_at
from changeflow.sinks.topics import FileTopic
from changeflow.sources.tables import read_table
from changeflow.streaming.audit import read_audit, run_audit_stream, run_audit_tail
from changeflow.streaming.dimensions import cell_store, read_cells_with_positions
from changeflow.streaming.sources import table_stream
from changeflow.streaming.topics import read_target, run_topic_load


def run_dim_sync(spark: SparkSession, base_dir: str, out_root: str, database: str | None = None) -> DataFrame:
    """Dimension sync over the landed topic with live rules and table lifecycle.

    Writes ``parsed`` (envelopes parsed once, for reuse), ``quarantine`` (values
    that are not JSON objects), ``schema_changes``, ``row_key_rejects``,
    ``unrouted`` (counts per table and op), and ``dimensions`` partitioned by
    ``sink_table`` so each dimension is its own folder; creates and drops the
    dimension tables in the catalog as the rules change.  Returns the visible cells.
    """
    utc(spark)
    parsed_path = f"{out_root}/parsed"
    envelopes = parse_envelopes(read_table(spark, base_dir, "cdc_records"), ("after",))
    (envelopes.withColumn("value", F.when(F.col("kind") == KIND_REJECT, F.col("value")))
     .write.mode("overwrite").parquet(parsed_path))
    parsed = spark.read.parquet(parsed_path)
    (parsed.where(F.col("kind") == KIND_REJECT).select(*MESSAGE_KEY, "kind", "value")
     .dropDuplicates(MESSAGE_KEY).write.mode("overwrite").parquet(f"{out_root}/quarantine"))
    (parsed.where(F.col("kind") == KIND_SCHEMA)
     .select(*MESSAGE_KEY, "db", "tbl", "file_no", "pos", "source_ts", "history_record")
     .dropDuplicates(MESSAGE_KEY).write.mode("overwrite").parquet(f"{out_root}/schema_changes"))

    ch = parsed.where((F.col("kind") == "change") & F.col("op").isin("r", "c", "u"))
    routed = with_row_key(route_live(ch.select(*MESSAGE_KEY, "tbl", "op", "after", "seq"),
                                     versions(spark, base_dir), "left"))
    routed.where(F.col("sink_table").isNull()).groupBy("tbl", "op").agg(
        F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out_root}/unrouted")
    (routed.where(F.col("sink_table").isNotNull() & (F.col("key_status") != "ok"))
     .select(*MESSAGE_KEY, "sink_table", "sink_row_key", F.col("key_status").alias("reason"))
     .dropDuplicates(MESSAGE_KEY).write.mode("overwrite").parquet(f"{out_root}/row_key_rejects"))

    actions = lifecycle_actions(rule_changes(rule_feed(spark, base_dir)))
    drops = (actions.where(F.col("action") == "drop").groupBy("sink_table")
             .agg(F.max("at").alias("dropped_at")))
    cells = latest_cells(cell_writes(routed.where(F.col("sink_table").isNotNull())))
    visible = as_cell_view(hide_before(cells, small_side(drops), ["sink_table"], "dropped_at"))
    dims = f"{out_root}/dimensions"
    visible.hint("rebalance", "sink_table").write.mode("overwrite").partitionBy("sink_table").parquet(dims)
    apply_lifecycle(spark, actions, dims, database or "changeflow_dims", f"{out_root}/catalog")
    return read_table_at(spark, dims, visible.schema)


def dim_sync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole dimension sync, written under a fresh folder; returns the visible cells."""
    return run_dim_sync(spark, base_dir, fresh_dir(spark, "dim-sync"))


def audit_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole audit job: the topic read as a stream, upserted into a date-partitioned table."""
    utc(spark)
    root = fresh_dir(spark, "audit-log")
    store = run_audit_stream(table_stream(spark, base_dir, "cdc_records"), f"{root}/table",
                             f"{root}/checkpoint")
    store.compact()
    return read_audit(spark, f"{root}/table")


def audit_tail_job(spark: SparkSession, base_dir: str, start: tuple[int, int] = (12801, 0),
                   databases: tuple[str, ...] = ("store",), tables: tuple[str, ...] = (r"store\.order_.*",)) -> DataFrame:
    """The audit job in latest mode: changes of the listed tables after a start position, without snapshot and history."""
    utc(spark)
    root = fresh_dir(spark, "audit-tail")
    run_audit_tail(table_stream(spark, base_dir, "cdc_records"), root, f"{root}/checkpoint", start,
                   list(databases), list(tables))
    return read_audit(spark, f"{root}/audit")


def dim_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest cells with positions after compacting the streaming sync's batch folders."""
    from changeflow.plans.common import start_rules
    from changeflow.streaming.dimensions import run_dim_stream

    utc(spark)
    root = fresh_dir(spark, "dim-compaction")
    run_dim_stream(table_stream(spark, base_dir, "cdc_records"), start_rules(spark, base_dir),
                   f"{root}/cells", f"{root}/checkpoint")
    cell_store(spark, f"{root}/cells").compact()
    return read_cells_with_positions(spark, f"{root}/cells")


def topic_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window topic consumed as a stream and appended as typed rows, once per batch."""
    utc(spark)
    root = fresh_dir(spark, "topic-load")
    run_topic_load(table_stream(spark, base_dir, "topic_messages"), f"{root}/table", f"{root}/checkpoint")
    return read_target(spark, f"{root}/table")


def topic_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every app_events message to a fresh topic and count what reads back per key and value."""
    utc(spark)
    msgs = read_table(spark, base_dir, "topic_messages").where(F.col("topic") == "app_events")
    topic = FileTopic(spark, fresh_dir(spark, "topic"), "app_events_copy")
    topic.publish(msgs.select("key", "value"), "0")
    back = topic.read("earliest")
    return back.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))


def ship_logs(spark: SparkSession, base_dir: str, topic_root: str, manifest_root: str) -> None:
    """Ship changed log files whole, scan by scan, remembering per-file times in a manifest.

    Only scans after the manifest's last scan are processed; a file is sent at a
    scan when its time is newer than the stored one (the manifest's, or that of an
    earlier pending scan).  Each scan is published as its own topic unit, and the
    manifest version is written only after publishing succeeded, so a rerun of a
    finished scan sends nothing and a retried scan replaces its own messages.
    """
    listings = read_table(spark, base_dir, "log_listings")
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["file_path", "line_no"])
    manifest = FileManifest(spark, manifest_root)
    state, last_scan = manifest.current()
    pending = listings if last_scan is None else listings.where(
        F.struct(F.unix_micros("scan_time"), "scan_id") > F.struct(F.lit(last_scan[0]).cast("bigint"),
                                                                   F.lit(last_scan[1]).cast("bigint")))
    reads = growing_file_reads_from(pending, state)
    sent = lines_present(reads, lines.select("file_path", "line_no", "byte_offset", "line"))
    topic = FileTopic(spark, topic_root, "applog")
    headers = F.create_map(F.lit("scan_id"), F.col("scan_id").cast("string"),
                           F.lit("file_path"), F.col("file_path"),
                           F.lit("line_no"), F.col("line_no").cast("string"))
    out = sent.select(F.col("file_path").alias("key"), F.col("line").alias("value"), headers.alias("_h"))
    topic.publish(out, unit=manifest.next_unit(), headers=F.col("_h"))
    manifest.advance(pending)


def log_ship_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole log shipping job; returns the messages read back from the topic."""
    utc(spark)
    root = fresh_dir(spark, "log-ship")
    ship_logs(spark, base_dir, f"{root}/topic", f"{root}/manifest")
    back = FileTopic(spark, f"{root}/topic", "applog").read("earliest")
    return back.select(F.col("headers")["scan_id"].cast("bigint").alias("scan_id"),
                       F.col("headers")["file_path"].alias("file_path"),
                       F.col("headers")["line_no"].cast("bigint").alias("line_no"),
                       F.col("value"))


def topic_tap_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the topic table read as a stream (final result over all of it)."""
    from changeflow.streaming.topics import run_topic_tap

    utc(spark)
    root = fresh_dir(spark, "topic-tap")
    run_topic_tap(table_stream(spark, base_dir, "topic_messages"), f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result")
