"""Topic queries: scans, the typed window-table load and its keyed upsert, and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.envelope import MESSAGE_KEY
from changeflow.operators.topics import parse_window_rows, start_condition
from changeflow.plans.common import utc
from changeflow.session import fresh_dir
from changeflow.sinks.batch_store import BatchStore
from changeflow.sources.tables import read_table

WINDOW_TOPIC = "dws_cart_add_uu_window"
TOPIC_COLUMNS = ["topic", "kpartition", "koffset", "ktime", "key", "value"]
WINDOW_COLUMNS = ["stt", "edt", "cur_date", "cart_add_uu_ct"]
UPSERT_SCHEMA = T.StructType([
    T.StructField("stt", T.TimestampType()), T.StructField("edt", T.TimestampType()),
    T.StructField("cur_date", T.DateType()), T.StructField("cart_add_uu_ct", T.LongType()),
    T.StructField("ktime", T.TimestampType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType())])


def topic_scan(spark: SparkSession, base_dir: str, topic: str = WINDOW_TOPIC,
               start="earliest") -> DataFrame:
    """Messages of one topic from earliest, latest or per-partition start offsets."""
    utc(spark)
    msgs = read_table(spark, base_dir, "topic_messages").where(F.col("topic") == topic)
    return msgs.where(start_condition(start)).select(*TOPIC_COLUMNS)


def window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct window-topic messages converted to typed rows (``ok`` marks JSON objects)."""
    msgs = topic_scan(spark, base_dir, WINDOW_TOPIC).dropDuplicates(MESSAGE_KEY)
    return parse_window_rows(msgs)


def jsonl_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the window topic appended to the target table, bad lines set aside.

    The load is one append unit of the target store (a rerun of the unit
    replaces it); messages that are not JSON objects go to the rejects table.
    Returns the target table as read back.
    """
    from changeflow.streaming.topics import read_target, reject_store, target_store

    out = out_dir or fresh_dir(spark, "jsonl-load")
    rows = window_rows(spark, base_dir).persist()
    target_store(spark, out).write_batch(rows.where("ok"), 0)
    reject_store(spark, out).write_batch(rows.where(~F.col("ok")), 0)
    rows.unpersist()
    return read_target(spark, out).select("kpartition", "koffset", *WINDOW_COLUMNS)


def jsonl_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window-topic messages that are not JSON objects, set aside with their raw value."""
    return window_rows(spark, base_dir).where(~F.col("ok")).select(*MESSAGE_KEY, "value")


def latest_window_rows(rows: DataFrame) -> DataFrame:
    """Latest row per window start by (ktime, kpartition, koffset), the upsert key order."""
    latest = rows.groupBy("stt").agg(
        F.max_by(F.struct(*WINDOW_COLUMNS, "ktime", "kpartition", "koffset"),
                 F.struct("ktime", "kpartition", "koffset")).alias("_r"))
    return latest.select(*[F.col("_r")[c].alias(c) for c in WINDOW_COLUMNS + ["ktime", "kpartition", "koffset"]])


def window_table_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The window table keyed by window start: repeated messages replace rather than duplicate.

    Rows are upserted into a store keyed by ``stt``; each load is a batch and
    readers keep the latest row per ``stt``, so loading the same messages again
    changes nothing.
    """
    out = out_dir or fresh_dir(spark, "window-table")
    store = BatchStore(spark, out, UPSERT_SCHEMA, latest_window_rows)
    rows = window_rows(spark, base_dir).where(F.col("ok") & F.col("stt").isNotNull())
    store.write_batch(latest_window_rows(rows), 0)
    return store.read().select(*WINDOW_COLUMNS)


def topic_tap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per topic and partition with offset range and null-key count."""
    utc(spark)
    return tap_partitions(read_table(spark, base_dir, "topic_messages"))


def tap_partitions(msgs: DataFrame) -> DataFrame:
    """Messages per topic and partition with offset range and null-key count (batch or stream)."""
    return msgs.groupBy("topic", "kpartition").agg(
        F.count(F.lit(1)).alias("n"), F.min("koffset").alias("min_koffset"),
        F.max("koffset").alias("max_koffset"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("n_null_key"))


# DuckDB reference SQL for the queries above.
_WINDOW_ROWS_SQL = """
WITH m AS (SELECT DISTINCT * FROM topic_messages WHERE topic = 'dws_cart_add_uu_window'),
o AS (SELECT *, value::JSON AS v FROM m WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
t AS (
    SELECT kpartition, koffset, ktime,
           CAST(try_strptime(v ->> '$.stt', '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS stt,
           CAST(try_strptime(v ->> '$.edt', '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS edt,
           CAST(try_strptime(v ->> '$.cur_date', '%Y-%m-%d') AS DATE) AS cur_date,
           CASE WHEN json_type(v -> '$.cart_add_uu_ct') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v ->> '$.cart_add_uu_ct' AS BIGINT)
                WHEN json_type(v -> '$.cart_add_uu_ct') = 'VARCHAR' AND regexp_full_match(v ->> '$.cart_add_uu_ct', '[0-9]+')
                THEN TRY_CAST(v ->> '$.cart_add_uu_ct' AS BIGINT) END AS cart_add_uu_ct
    FROM o
)
"""

TYPED_WINDOW_ROWS_SQL = _WINDOW_ROWS_SQL + "SELECT kpartition, koffset, stt, edt, cur_date, cart_add_uu_ct FROM t"

LATEST_WINDOW_ROW_PER_START_SQL = _WINDOW_ROWS_SQL + """
SELECT stt, edt, cur_date, cart_add_uu_ct FROM (
    SELECT *, row_number() OVER (PARTITION BY stt ORDER BY ktime DESC, kpartition DESC, koffset DESC) AS rn
    FROM t WHERE stt IS NOT NULL) WHERE rn = 1
"""

PARTITION_PROFILE_SQL = """
SELECT topic, kpartition, count(*) AS n, min(koffset) AS min_koffset, max(koffset) AS max_koffset,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key
FROM topic_messages GROUP BY topic, kpartition
"""
