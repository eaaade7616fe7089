"""Initial snapshots: rows of a source table wrapped as snapshot (op r) change messages.

An initial start reads the current table, emits each row as an ``r`` envelope
at the first binlog position, and follows it with every change after the
snapshot position.  Wrapping a table scan (Parquet, or a partitioned JDBC read)
this way lets the snapshot flow through the same operators as captured changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.envelope import MESSAGE_KEY

FIRST_FILE = "mysql-bin.000001"
FIRST_POS = 4


def snapshot_envelopes(rows: DataFrame, server: str, db: str, table: str, key_columns: list[str],
                       snapshot_ms: int = 0) -> DataFrame:
    """Landed-message rows (``topic, kpartition, koffset, ktime, key, value``) for a table snapshot.

    Images keep every column, JSON nulls included; the record key is a JSON
    object of ``key_columns`` in the given order.  Offsets are unique but not
    dense, as on a broker.
    """
    cols = rows.columns
    source = F.struct(F.lit(db).alias("db"), F.lit(table).alias("table"), F.lit(FIRST_FILE).alias("file"),
                      F.lit(FIRST_POS).alias("pos"), F.lit(0).alias("row"), F.lit("true").alias("snapshot"),
                      F.lit(snapshot_ms).cast("bigint").alias("ts_ms"))
    envelope = F.struct(F.lit(None).cast("string").alias("before"),
                        F.struct(*[F.col(c) for c in cols]).alias("after"), source.alias("source"),
                        F.lit("r").alias("op"), F.lit(snapshot_ms).cast("bigint").alias("ts_ms"))
    keep_nulls = {"ignoreNullFields": "false"}
    return rows.select(
        F.lit(f"{server}.{db}.{table}").alias("topic"), F.lit(0).alias("kpartition"),
        F.monotonically_increasing_id().alias("koffset"),
        F.timestamp_millis(F.lit(snapshot_ms).cast("bigint")).alias("ktime"),
        F.to_json(F.struct(*[F.col(c) for c in key_columns]), keep_nulls).alias("key"),
        F.to_json(envelope, keep_nulls).alias("value"))


def snapshot_then_changes(snapshot: DataFrame, captured: DataFrame) -> DataFrame:
    """Snapshot messages followed by captured messages: one feed for an initial start."""
    return snapshot.select(*MESSAGE_KEY, "ktime", "key", "value").unionByName(
        captured.select(*MESSAGE_KEY, "ktime", "key", "value"))
