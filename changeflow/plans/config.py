"""Rule queries: start-up rules, the rule feed, folded state, versions and lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.rules import (
    bootstrap_rules, current_rules, lifecycle_actions, rule_changes, rule_feed_summary,
)
from changeflow.plans.common import rule_feed, versions
from changeflow.session import fresh_dir
from changeflow.sinks.catalog import apply_lifecycle
from changeflow.sinks.tables import read_table_at, write_table
from changeflow.sources.tables import read_rules


def config_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start-up rules, normalised; execution fails if a source table has two rules."""
    return bootstrap_rules(read_rules(spark, base_dir))


def rule_feed_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rule line classified as change, schema_change or reject, with its fields.

    Rejected lines are written with their raw text to ``out_dir/quarantine``
    before anything reaches routing state.
    """
    out = out_dir or fresh_dir(spark, "rule-feed")
    feed = rule_feed(spark, base_dir)
    write_table(feed.where(F.col("kind") == "reject").select("line_no", "value"), f"{out}/quarantine")
    return rule_feed_summary(feed)


def config_current(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules in force after folding the whole rule feed onto the start-up rules.

    Lines that are not rule changes are skipped and reported in
    ``out_dir/skipped_rule_lines``.
    """
    out = out_dir or fresh_dir(spark, "config-current")
    write_table(skipped_rule_lines(spark, base_dir), f"{out}/skipped_rule_lines")
    return current_rules(versions(spark, base_dir))


def config_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity ranges of every rule version."""
    return versions(spark, base_dir).select(
        "source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key",
        "from_file", "from_pos", "to_file", "to_pos")


def config_lifecycle(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     database: str = "changeflow_lifecycle") -> DataFrame:
    """Ordered create and drop actions on dimension tables implied by the rule feed.

    The actions are also applied to the catalog (``database``), creating missing
    tables over ``out_dir/dimensions/sink_table=<name>`` and dropping dropped
    ones; applying them again changes nothing.
    """
    out = out_dir or fresh_dir(spark, "config-lifecycle")
    actions = lifecycle_actions(rule_changes(rule_feed(spark, base_dir))).select(
        "step", "action", "sink_table", "file_no", "pos")
    write_table(actions, f"{out}/actions")
    done = read_table_at(spark, f"{out}/actions", actions.schema)
    apply_lifecycle(spark, done, f"{out}/dimensions", database, f"{out}/catalog")
    return done


def skipped_rule_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule lines that are not changes (rejects and schema changes), for reporting."""
    return rule_feed(spark, base_dir).where(F.col("kind") != "change").select("line_no", "kind", "value")

