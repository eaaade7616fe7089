"""Routing rules: start-up table, rule change feed, folded state, versions and lifecycle.

The rule table maps a source table to a dimension table: sink table name, a
column allow-list, a column family and the image column holding the row key.
The rule table is itself captured, so its changes arrive as envelopes in a
second feed.  Folding that feed onto the start-up rules, in binlog position
order, gives the rules in force at any position; the versions it produces carry
validity ranges so that a replay can route each data change by the rule in force
at its own position.

Rule data is configuration-sized (one row per routed source table and one per
edit), so windows partitioned by ``source_table`` are cheap; nothing here grows
with the data feed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.parsing import with_json_object
from changeflow.functions.position import file_number, op_rank

RULE_FIELDS = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key", "sink_extend"]
RULE_OUT = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]
DEFAULT_FAMILY = "info"

RULE_IMAGE = T.StructType([T.StructField(f, T.StringType()) for f in RULE_FIELDS])
RULE_ENVELOPE = T.StructType([
    T.StructField("before", RULE_IMAGE),
    T.StructField("after", RULE_IMAGE),
    T.StructField("source", T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("row", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
    ])),
    T.StructField("op", T.StringType()),
    T.StructField("historyRecord", T.StringType()),
])

RULE_STATE = ("struct<source_table:string,sink_table:string,sink_columns:string,"
              "sink_family:string,sink_row_key:string>")

# Start-up rules and snapshot rule rows take effect at the first binlog position.
STARTUP_FILE = 1
STARTUP_POS = 4


def _snake(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def normalise_rule_columns(df: DataFrame) -> DataFrame:
    """Accept rule columns spelled in snake_case or camelCase; emit snake_case."""
    renames = {c: _snake(c) for c in df.columns if _snake(c) != c}
    out = df.withColumnsRenamed(renames) if renames else df
    for f in RULE_FIELDS:
        if f not in out.columns:
            out = out.withColumn(f, F.lit(None).cast("string"))
    return out.select(*RULE_FIELDS)


def family_or_default(col: Column) -> Column:
    """Column family of a rule: ``info`` when unset."""
    return F.coalesce(col, F.lit(DEFAULT_FAMILY))


def column_list(sink_columns: Column) -> Column:
    """Split a comma-separated allow-list: no trimming, empty pieces dropped, NULL gives []."""
    return F.coalesce(F.array_remove(F.split(sink_columns, ","), ""), F.array().cast("array<string>"))


def bootstrap_rules(rules: DataFrame) -> DataFrame:
    """Normalised start-up rules, failing at execution if a source table has two rules.

    The duplicate check is a window count evaluated with the rows, so the check
    runs where the data is and no rule is silently overwritten.
    """
    dup = F.count(F.lit(1)).over(Window.partitionBy("source_table")) > 1
    checked = F.coalesce(
        F.when(dup, F.raise_error(F.concat(F.lit("repeated rule for source_table "),
                                           F.coalesce(F.col("source_table"), F.lit("NULL"))))).cast("string"),
        F.col("source_table"))
    return normalise_rule_columns(rules).select(
        checked.alias("source_table"),
        F.col("sink_table"),
        column_list(F.col("sink_columns")).alias("columns"),
        family_or_default(F.col("sink_family")).alias("sink_family"),
        F.col("sink_row_key"),
    )


def parse_rule_feed(lines: DataFrame) -> DataFrame:
    """Parse raw rule change lines (``line_no, value``) and classify each line.

    kind is ``change`` (JSON object with op r, c, u or d), ``schema_change`` (JSON
    object without op that has historyRecord) or ``reject``.
    """
    p = with_json_object(lines, F.col("value"), RULE_ENVELOPE, "_e")
    e = F.col("_e")
    is_object = e.isNotNull()
    is_change = is_object & e["op"].isin("r", "c", "u", "d")
    kind = (F.when(is_change, F.lit("change"))
            .when(is_object & e["op"].isNull() & e["historyRecord"].isNotNull(), F.lit("schema_change"))
            .otherwise(F.lit("reject")))
    op = F.when(is_change, e["op"])
    file_no = F.when(is_change, file_number(e["source"]["file"]))
    pos = F.when(is_change, e["source"]["pos"].try_cast("bigint"))
    row = F.when(is_change, e["source"]["row"].try_cast("int"))
    return p.select(
        "line_no", "value", kind.alias("kind"), op.alias("op"),
        F.when(is_change, e["before"]).alias("before"),
        F.when(is_change, e["after"]).alias("after"),
        file_no.alias("file_no"), pos.alias("pos"), row.alias("row"),
    )


def rule_feed_summary(parsed: DataFrame) -> DataFrame:
    """One row per rule line: kind, op, tables (from before for deletes), position."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return parsed.select(
        "line_no", "kind", "op",
        image["source_table"].alias("source_table"),
        image["sink_table"].alias("sink_table"),
        "file_no", "pos",
    )


def rule_changes(parsed: DataFrame) -> DataFrame:
    """Distinct rule changes in position order; a re-captured change (same op, position
    and images) acts once and keeps its first line."""
    changes = parsed.where(F.col("kind") == "change")
    ident = ["op", "file_no", "pos", "row", "before", "after"]
    return (changes.groupBy(*ident).agg(F.min("line_no").alias("line_no"))
            .withColumn("rank", op_rank(F.col("op"))))


def _rule_struct(img: Column) -> Column:
    return F.struct(img["source_table"].alias("source_table"), img["sink_table"].alias("sink_table"),
                    img["sink_columns"].alias("sink_columns"),
                    family_or_default(img["sink_family"]).alias("sink_family"),
                    img["sink_row_key"].alias("sink_row_key"))


def rule_actions(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Set and remove actions per source table, start-up rules first.

    ``ord`` orders actions: struct(rank, file_no, pos, row, sub, line_no) with rank
    -1 for start-up rules, 0 for snapshot rule rows and 1 for changes; ``sub``
    puts the removal of a renamed source table before the new rule's set.
    ``at`` is the position a data change compares against: struct(rank, file_no,
    pos, row), the same shape as a data change's ``seq``.
    """
    boot = normalise_rule_columns(rules).select(
        F.col("source_table"), F.lit("set").alias("action"),
        _rule_struct(F.struct(*[F.col(c) for c in RULE_FIELDS])).alias("rule"),
        F.lit(-1).alias("rank"), F.lit(STARTUP_FILE).cast("bigint").alias("file_no"),
        F.lit(STARTUP_POS).cast("bigint").alias("pos"), F.lit(0).alias("row"),
        F.lit(0).alias("sub"), F.lit(0).cast("bigint").alias("line_no"))
    set_ops = changes.where(F.col("op").isin("r", "c", "u")).select(
        F.col("after")["source_table"].alias("source_table"), F.lit("set").alias("action"),
        _rule_struct(F.col("after")).alias("rule"),
        "rank", "file_no", "pos", "row", F.lit(1).alias("sub"), "line_no")
    removed = ((F.col("op") == "d") |
               ((F.col("op") == "u") &
                ~F.col("before")["source_table"].eqNullSafe(F.col("after")["source_table"])))
    remove_ops = changes.where(removed & F.col("before").isNotNull()).select(
        F.col("before")["source_table"].alias("source_table"), F.lit("remove").alias("action"),
        F.lit(None).cast(RULE_STATE).alias("rule"),
        "rank", "file_no", "pos", "row", F.lit(0).alias("sub"), "line_no")
    acts = boot.unionByName(set_ops).unionByName(remove_ops).where(F.col("source_table").isNotNull())
    return (acts
            .withColumn("ord", F.struct("rank", "file_no", "pos", "row", "sub", "line_no"))
            .withColumn("at", F.struct(
                F.col("rank"), F.col("file_no"), F.col("pos"), F.col("row"))))


def rule_versions(actions: DataFrame) -> DataFrame:
    """Validity ranges of rule versions per source table.

    A set starts a version unless it repeats the rule already in force; a version
    ends at the next set that starts a version or at the next removal.  Output:
    rule columns, ``from_file, from_pos, to_file, to_pos`` and the comparable
    positions ``from_at`` and ``to_at`` (NULL while in force).  Start-up rules and
    snapshot rule rows count as written at file 1, position 4.
    """
    early = F.col("at")["rank"] <= 0
    actions = (actions.withColumn("file_no", F.when(early, F.lit(STARTUP_FILE).cast("bigint")).otherwise(F.col("file_no")))
               .withColumn("pos", F.when(early, F.lit(STARTUP_POS).cast("bigint")).otherwise(F.col("pos"))))
    w = Window.partitionBy("source_table").orderBy("ord")
    marked = (actions
              .withColumn("_prev_action", F.lag("action").over(w))
              .withColumn("_prev_rule", F.lag("rule").over(w)))
    repeat = (F.col("action") == "set") & (F.col("_prev_action") == "set") & \
        F.col("_prev_rule").eqNullSafe(F.col("rule"))
    kept = marked.where(~F.coalesce(repeat, F.lit(False)))
    ended = (kept
             .withColumn("_next_file", F.lead("file_no").over(w))
             .withColumn("_next_pos", F.lead("pos").over(w))
             .withColumn("_next_at", F.lead("at").over(w)))
    return ended.where(F.col("action") == "set").select(
        "source_table",
        F.col("rule")["sink_table"].alias("sink_table"),
        F.col("rule")["sink_columns"].alias("sink_columns"),
        F.col("rule")["sink_family"].alias("sink_family"),
        F.col("rule")["sink_row_key"].alias("sink_row_key"),
        F.col("file_no").alias("from_file"), F.col("pos").alias("from_pos"),
        F.col("_next_file").alias("to_file"), F.col("_next_pos").alias("to_pos"),
        F.col("at").alias("from_at"), F.col("_next_at").alias("to_at"),
    )


def current_rules(versions: DataFrame) -> DataFrame:
    """Rules in force after the whole feed: the versions that never ended."""
    return versions.where(F.col("to_at").isNull()).select(*RULE_OUT)


def lifecycle_actions(changes: DataFrame) -> DataFrame:
    """Ordered create and drop actions on dimension tables implied by rule changes.

    r and c create after.sink_table; d drops before.sink_table; u drops
    before.sink_table and then creates after.sink_table, even under the same name.
    ``step`` numbers the actions from 1; the global ordering window is sized by the
    rule feed, not by data.
    """
    creates = changes.where(F.col("op").isin("r", "c", "u")).select(
        F.lit("create").alias("action"), F.col("after")["sink_table"].alias("sink_table"),
        "rank", "file_no", "pos", "row", "line_no", F.lit(1).alias("sub"))
    drops = changes.where(F.col("op").isin("u", "d")).select(
        F.lit("drop").alias("action"), F.col("before")["sink_table"].alias("sink_table"),
        "rank", "file_no", "pos", "row", "line_no", F.lit(0).alias("sub"))
    acts = creates.unionByName(drops)
    w = Window.orderBy("rank", "file_no", "pos", "row", "line_no", "sub")
    return acts.select(F.row_number().over(w).cast("int").alias("step"), "action", "sink_table",
                       "file_no", "pos", F.struct("rank", "file_no", "pos", "row").alias("at"))
