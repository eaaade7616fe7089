"""Shared inputs of the query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from changeflow.operators.envelope import CHANGE_OPS, IMAGES, MESSAGE_KEY, parse_envelopes, row_changes
from changeflow.operators.rules import parse_rule_feed, rule_actions, rule_changes, rule_versions
from changeflow.sources.tables import once_per_message, read_rules, read_table


def utc(spark: SparkSession) -> None:
    """All times are computed and rendered in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def parsed_records(spark: SparkSession, base_dir: str, images: tuple[str, ...] = IMAGES) -> DataFrame:
    """Landed change messages with typed envelope columns; only the listed images are parsed."""
    utc(spark)
    return parse_envelopes(read_table(spark, base_dir, "cdc_records"), images)


def changes(spark: SparkSession, base_dir: str, ops: tuple[str, ...] = CHANGE_OPS,
            columns: list[str] | None = None, distinct: bool = True, where: Column | None = None) -> DataFrame:
    """Row changes with the given ops; with ``distinct``, one row per message id.

    ``columns`` limits which columns are kept and which images are parsed at all.
    Copies go before anything is parsed.
    """
    images = IMAGES if columns is None else tuple(i for i in IMAGES if i in columns)
    if distinct:
        utc(spark)
        records = once_per_message(read_table(spark, base_dir, "cdc_records", spread=False), MESSAGE_KEY)
        df = row_changes(parse_envelopes(records, images), ops)
    else:
        df = row_changes(parsed_records(spark, base_dir, images), ops)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        keep = list(dict.fromkeys(MESSAGE_KEY + columns))
        df = df.select(*keep)
    return df


def start_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routing rules as read at job start, with snake_case column names."""
    return read_rules(spark, base_dir)


def rule_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule table's change lines, parsed and classified."""
    return parse_rule_feed(read_table(spark, base_dir, "rule_events"))


def versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule versions with validity ranges: the start-up rules folded with the rule feed."""
    feed = rule_feed(spark, base_dir)
    return rule_versions(rule_actions(start_rules(spark, base_dir), rule_changes(feed)))


# DuckDB SQL: distinct landed messages whose value is a JSON object with op r, c, u or d,
# with position fields; images stay JSON.  Shared by the reference SQL of the queries.
CHANGES_CTE_SQL = """
WITH msg AS (
    SELECT DISTINCT topic, kpartition, koffset, ktime, key, value FROM cdc_records
), obj AS (
    SELECT *, value::JSON AS v FROM msg
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), chg AS (
    SELECT topic, kpartition, koffset, ktime, key, v,
           v ->> '$.op' AS op,
           v ->> '$.source.db' AS db,
           v ->> '$.source.table' AS tbl,
           TRY_CAST(NULLIF(regexp_extract(v ->> '$.source.file', '([0-9]+)$', 1), '') AS BIGINT) AS file_no,
           TRY_CAST(v ->> '$.source.pos' AS BIGINT) AS pos,
           TRY_CAST(v ->> '$.source.row' AS INTEGER) AS rw,
           CASE WHEN v ->> '$.op' = 'r' THEN 0 ELSE 1 END AS rnk,
           TRY_CAST(v ->> '$.source.ts_ms' AS BIGINT) AS source_ms,
           TRY_CAST(v ->> '$.ts_ms' AS BIGINT) AS capture_ms,
           CASE WHEN json_type(v -> '$.before') = 'OBJECT' THEN v -> '$.before' END AS before_j,
           CASE WHEN json_type(v -> '$.after') = 'OBJECT' THEN v -> '$.after' END AS after_j
    FROM obj WHERE v ->> '$.op' IN ('r', 'c', 'u', 'd')
)
"""
