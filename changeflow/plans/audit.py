"""Audit log queries: flatten, upsert, collision-free ids, conforming and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.audit import (
    AUDIT_COLUMNS, as_audit_record, audit_date, conform, flatten, unique_id, upsert_latest,
)
from changeflow.plans.common import CHANGES_CTE_SQL, changes
from changeflow.session import fresh_dir
from changeflow.sinks.tables import read_table_at, write_table

_AUDIT_INPUT = ["key", "op", "before", "after", "capture_ts_ms", "seq", "db", "tbl",
                "file_no", "pos", "row"]

FLAT_COLUMNS = ["id", "op", "database", "tableName", "before", "after", "ts", "topic",
                "kpartition", "koffset"]


def audit_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct captured row change as a flat record of seven strings."""
    return flatten(changes(spark, base_dir, columns=_AUDIT_INPUT)).select(*FLAT_COLUMNS)


def audit_records(spark: SparkSession, base_dir: str, distinct: bool = False) -> DataFrame:
    """Audit records with ordering columns; landing copies need no de-duplication
    before an upsert because they produce the same record at the same position."""
    return as_audit_record(flatten(changes(spark, base_dir, columns=_AUDIT_INPUT, distinct=distinct)))


def audit_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit table after insert-or-update by change id.

    The records are merged by id into the audit table under ``out_dir``
    (partitioned by the UTC date of ``ts``); the result is the table as read back.
    """
    from changeflow.streaming.audit import audit_store, merge_audit

    store = audit_store(spark, out_dir or fresh_dir(spark, "audit-upsert"))
    store.write_batch(merge_audit(audit_records(spark, base_dir)), 0)
    return store.read().select(*AUDIT_COLUMNS)


def audit_upserted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit upsert computed without writing (latest record per id)."""
    return upsert_latest(audit_records(spark, base_dir)).select(*AUDIT_COLUMNS)


def audit_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit upsert with ids extended by database, table and binlog position."""
    flat = flatten(changes(spark, base_dir, columns=_AUDIT_INPUT, distinct=False))
    flat = flat.withColumn("id", unique_id(F.col("id"), F.col("db"), F.col("tbl"), F.col("file_no"),
                                           F.col("pos"), F.col("row")))
    return upsert_latest(as_audit_record(flat)).select(*AUDIT_COLUMNS)


def audit_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit ids carried by more than one distinct change (db, table, position)."""
    flat = flatten(changes(spark, base_dir, columns=_AUDIT_INPUT, distinct=False))
    per_change = flat.select("id", "db", "tbl", "file_no", "pos", "row").distinct()
    return (per_change.groupBy("id").agg(F.count(F.lit(1)).alias("n_changes"),
                                         F.countDistinct("tbl").alias("n_tables"))
            .where(F.col("n_changes") >= 2))


DEFAULT_TARGET = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("before_text", T.StringType()),
    T.StructField("after_text", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_ms", T.LongType()),
])


def audit_conform(spark: SparkSession, base_dir: str, target: T.StructType = DEFAULT_TARGET) -> DataFrame:
    """Audit rows bound by position to a target table with other names and types."""
    return conform(audit_upserted(spark, base_dir), target)


def audit_partition_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and deletes per UTC date and table of the audit table.

    The audit rows are written with one folder per ``dt`` (partitions created as
    needed) and the report is computed from the written table.
    """
    path = f"{out_dir or fresh_dir(spark, 'audit-partitions')}/audit"
    rows = audit_upserted(spark, base_dir).withColumn("dt", audit_date(F.col("ts")))
    write_table(rows, path, partition_by=["dt"])
    a = read_table_at(spark, path, rows.schema)
    return a.groupBy("dt", "t_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("op") == "DELETE", F.lit(1))).alias("n_deletes"))



# DuckDB reference SQL for the queries above.
_FLAT_SQL = CHANGES_CTE_SQL + """
, flat AS (
    SELECT topic, kpartition, koffset, rnk, file_no, pos, rw, db, tbl,
           CASE WHEN key IS NULL THEN 'null' ELSE array_to_string(list_transform(json_keys(key::JSON),
                lambda k: COALESCE(key::JSON ->> ('$."' || k || '"'), 'null')), ',') END
             || '_' || CAST(capture_ms AS VARCHAR) AS id,
           CASE op WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END AS op,
           CASE WHEN len(string_split(topic, '.')) = 3 THEN string_split(topic, '.')[2] END AS database,
           CASE WHEN len(string_split(topic, '.')) = 3 THEN string_split(topic, '.')[3] END AS tableName,
           CASE WHEN before_j IS NOT NULL THEN '{' || array_to_string(list_transform(list_sort(json_keys(before_j)),
                lambda k: k || '=' || COALESCE(before_j ->> ('$."' || k || '"'), 'null')), ', ') || '}' END AS before,
           CASE WHEN after_j IS NOT NULL THEN '{' || array_to_string(list_transform(list_sort(json_keys(after_j)),
                lambda k: k || '=' || COALESCE(after_j ->> ('$."' || k || '"'), 'null')), ', ') || '}' END AS after,
           CAST(capture_ms AS VARCHAR) AS ts
    FROM chg
)
"""

FLAT_CHANGE_RECORDS_SQL = _FLAT_SQL + """
SELECT id, op, database, tableName, before, after, ts, topic, kpartition, koffset FROM flat
"""

_LATEST_PER_ID_SQL = """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rnk DESC, file_no DESC, pos DESC, rw DESC,
                                                         koffset DESC, kpartition DESC, topic DESC) AS rn
    FROM flat
)
SELECT id, op, database AS db_name, before AS log_before, after AS log_after, tableName AS t_name, ts
FROM ranked WHERE rn = 1
"""

LATEST_AUDIT_RECORD_PER_ID_SQL = _FLAT_SQL + _LATEST_PER_ID_SQL

ORDER_AUDIT_AFTER_START_SQL = _FLAT_SQL.replace("FROM chg\n", r"""FROM chg
    WHERE chg.op IN ('c', 'u', 'd') AND (file_no, pos) > (12801, 0)
      AND db = 'store' AND regexp_full_match(db || '.' || tbl, 'store\.order_.*')
""") + _LATEST_PER_ID_SQL
