"""Routing of data changes to dimension tables.

Static routing joins each change to the start-up rule of its source table, as
the long-running job does: the rule set is fixed when the job starts.  Live
routing joins each change to the rule version in force at the change's own
binlog position, so a rule edit governs only later changes.  Both joins put the
configuration-sized rule side in a broadcast after a size check, so the change
feed is never shuffled for routing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.images import has_column, image_get
from changeflow.operators.joins import small_side
from changeflow.operators.rules import column_list, family_or_default


def target_name(sink_table: Column, namespace: str | None) -> Column:
    """Dimension target: ``namespace:sink_table``, or the sink table alone without a namespace."""
    if namespace:
        return F.concat(F.lit(f"{namespace}:"), sink_table)
    return sink_table


def route_static(changes: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join changes to start-up rules on ``tbl == source_table`` (exact, database ignored).

    Adds ``source_table, sink_table, sink_columns, family, sink_row_key``.
    """
    r = rules.select(
        F.col("source_table"), F.col("sink_table"), F.col("sink_columns"),
        family_or_default(F.col("sink_family")).alias("family"), F.col("sink_row_key"))
    small = small_side(r)
    return changes.join(small, changes["tbl"] == small["source_table"], how)


def unrouted(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes whose table has no start-up rule."""
    small = small_side(rules.select("source_table"))
    return changes.join(small, changes["tbl"] == small["source_table"], "left_anti")


def route_live(changes: DataFrame, versions: DataFrame, how: str = "left") -> DataFrame:
    """Join each change to the rule version of its table in force at its position.

    A version is in force at position ``p`` when it started strictly before ``p``
    and had not ended strictly before ``p``.  Snapshot rows see only the start-up
    rules, whatever snapshot rows of the rule table say.  Versions of one source table never
    overlap, so each change matches at most one.  The equality on the table name
    makes this a broadcast hash join with a range condition, not a cross join.
    """
    v = versions.select(
        F.col("source_table"), F.col("sink_table"), F.col("sink_columns"),
        family_or_default(F.col("sink_family")).alias("family"), F.col("sink_row_key"),
        F.col("from_file"), F.col("from_pos"), F.col("from_at"), F.col("to_at"))
    v = small_side(v)
    in_force = (v["from_at"] < changes["seq"]) & (v["to_at"].isNull() | (v["to_at"] >= changes["seq"]))
    at_start = (v["from_at"]["rank"] == -1) & (v["to_at"].isNull() | (v["to_at"]["rank"] >= 0))
    cond = (changes["tbl"] == v["source_table"]) & F.when(changes["seq"]["rank"] == 0, at_start).otherwise(in_force)
    return changes.join(v, cond, how)


def with_row_key(routed: DataFrame, image: Column | None = None) -> DataFrame:
    """Add ``row_key`` (image value of the rule's row-key column) and ``key_status``:
    ``ok``, ``missing`` (no such column) or ``null`` (JSON null)."""
    img = F.col("after") if image is None else image
    key_col = F.col("sink_row_key")
    present = has_column(img, key_col)
    value = image_get(img, key_col)
    status = (F.when(~present, F.lit("missing")).when(value.isNull(), F.lit("null"))
              .otherwise(F.lit("ok")))
    return routed.withColumn("row_key", value).withColumn("key_status", status)


def project_columns(image: Column, sink_columns: Column) -> Column:
    """Keep only image columns named in the rule's allow-list (exact, case-sensitive)."""
    allowed = column_list(sink_columns)
    return F.map_filter(image, lambda k, v: F.array_contains(allowed, k))
