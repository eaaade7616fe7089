"""Routing queries: static and live routing, unrouted counts, row-key rejects and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.envelope import MESSAGE_KEY
from changeflow.operators.routing import route_live as live_join
from changeflow.operators.routing import route_static as static_join
from changeflow.operators.routing import target_name, unrouted, with_row_key
from changeflow.plans.common import CHANGES_CTE_SQL, changes, start_rules, versions
from changeflow.session import fresh_dir
from changeflow.sinks.tables import read_table_at, write_table


def route_static(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Each r/c/u change routed by the start-up rules, with its target and row key."""
    ch = changes(spark, base_dir, ops=("r", "c", "u"), columns=["tbl", "after"])
    routed = with_row_key(static_join(ch, start_rules(spark, base_dir)))
    return routed.select(*MESSAGE_KEY, "source_table",
                         target_name(F.col("sink_table"), namespace).alias("target"), "row_key")


def route_unrouted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes dropped because their table has no start-up rule, counted per table and op."""
    ch = changes(spark, base_dir, columns=["tbl", "op"])
    return unrouted(ch, start_rules(spark, base_dir)).groupBy("tbl", "op").agg(
        F.count(F.lit(1)).alias("n"))


def _live(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = changes(spark, base_dir, columns=["tbl", "op", "after", "seq"])
    return live_join(ch, versions(spark, base_dir), "left")


def route_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change with the sink table of the rule in force at its own position."""
    return _live(spark, base_dir).select(*MESSAGE_KEY, "tbl", "op", "sink_table")


def row_key_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed r/c/u changes whose image lacks the rule's row-key column or holds null there.

    They are written to the quarantine table ``out_dir/row_key_rejects`` (with
    their image) instead of failing the job; the result is read back from it.
    """
    out = out_dir or fresh_dir(spark, "row-key-rejects")
    routed = with_row_key(_live(spark, base_dir).where(
        F.col("sink_table").isNotNull() & F.col("op").isin("r", "c", "u")))
    rejects = routed.where(F.col("key_status") != "ok").select(
        *MESSAGE_KEY, "sink_table", "sink_row_key", F.col("key_status").alias("reason"), "after")
    write_table(rejects, f"{out}/row_key_rejects")
    return read_table_at(spark, f"{out}/row_key_rejects", rejects.schema).drop("after")


def rule_version_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes routed by each rule version while in force, and how many lacked a row key."""
    vers = versions(spark, base_dir)
    ch = changes(spark, base_dir, columns=["tbl", "op", "after", "seq"])
    routed = with_row_key(live_join(ch, vers, "inner"))
    keyless = F.col("op").isin("r", "c", "u") & (F.col("key_status") != "ok")
    used = routed.groupBy("source_table", "from_file", "from_pos").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(keyless, F.lit(1))).alias("n_keyless"))
    out = vers.select("source_table", "from_file", "from_pos", "sink_table").join(
        used, ["source_table", "from_file", "from_pos"], "left")
    return out.select("source_table", "from_file", "from_pos", "sink_table",
                      F.coalesce("n_changes", F.lit(0)).cast("bigint").alias("n_changes"),
                      F.coalesce("n_keyless", F.lit(0)).cast("bigint").alias("n_keyless"))


# DuckDB reference SQL for the queries above.
STATIC_ROUTES_SQL = CHANGES_CTE_SQL + """
SELECT c.topic, c.kpartition, c.koffset, r.source_table, r.sink_table AS target,
       c.after_j ->> ('$."' || r.sink_row_key || '"') AS row_key
FROM chg c JOIN dim_rules r ON c.tbl = r.source_table
WHERE c.op IN ('r', 'c', 'u')
"""

UNROUTED_COUNTS_SQL = CHANGES_CTE_SQL + """
SELECT tbl, op, count(*) AS n FROM chg
WHERE tbl IS NULL OR tbl NOT IN (SELECT source_table FROM dim_rules)
GROUP BY tbl, op
"""
