"""The whole dimension sync as a restartable stream with rules that change while it runs.

Two streams feed it: the rule table's changes, appended batch by batch to a rule
store (see :mod:`changeflow.streaming.routing`), and the change topic.  Each data
batch keeps its parsed changes by source table, routes them by the rule version in
force at their position, and writes the latest cell per ``(sink_table, row_key,
qualifier)``, tagged with the source table and the start of the rule version that
wrote it.  Quarantined values, schema changes, routed changes without a row key and
a profile of the batch go to tables of their own.

A rule change may arrive after data that it governs.  The next run then finds from
where on its source table's versions differ, withdraws the cells that those versions
wrote with one retraction record, and routes the kept changes of that stretch again,
all batches in one job.  Cells are merged within a source table and rule version
only, so a retraction never uncovers a gap and the store can be compacted.

Every output is numbered by the rule batch it was routed with (its epoch) and the
data batch, so a repeated attempt replaces its own output, and cells of an epoch
before a retraction are told from those that replace them.

Readers leave out withdrawn cells, merge the rest by position and hide cells of a
sink table written before that table's last drop; the catalog gets the create and
drop actions of all rule changes seen, applied idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from changeflow.operators.dimensions import CELL_COLUMNS, CELL_KEY, as_cell_view, hide_before, latest_cells
from changeflow.operators.envelope import KIND_REJECT, KIND_SCHEMA, MESSAGE_KEY, parse_envelopes
from changeflow.operators.joins import small_side
from changeflow.operators.routing import route_live, with_row_key
from changeflow.operators.rules import lifecycle_actions, rule_actions, rule_changes, rule_versions
from changeflow.sinks.batch_store import BatchStore
from changeflow.sinks.catalog import apply_lifecycle
from changeflow.streaming.dimensions import SEQ, pinned_rules
from changeflow.streaming.routing import rule_store
from changeflow.streaming.runner import drain

#: Where an output comes from: source table, start of the rule version, and epoch.
ORIGIN = [T.StructField("tbl", T.StringType()), T.StructField("from_at", SEQ), T.StructField("epoch", T.LongType())]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("value", T.StringType())])
SCHEMA_CHANGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("db", T.StringType()),
    T.StructField("tbl", T.StringType()), T.StructField("file_no", T.LongType()),
    T.StructField("pos", T.LongType()), T.StructField("history_record", T.StringType())])
TAP_SCHEMA = T.StructType([
    T.StructField("tbl", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("first_ktime", T.TimestampType()), T.StructField("last_ktime", T.TimestampType())])
KEYLESS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("sink_table", T.StringType()),
    T.StructField("sink_row_key", T.StringType()), T.StructField("reason", T.StringType()), *ORIGIN])
CELL_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in CELL_COLUMNS], T.StructField("seq", SEQ), *ORIGIN])
RETRACTION_SCHEMA = T.StructType([T.StructField("tbl", T.StringType()), T.StructField("since", SEQ), T.StructField("retracted", T.LongType())])

CHANGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("tbl", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("after", T.MapType(T.StringType(), T.StringType())),
    T.StructField("seq", SEQ)])


def _once_per_message(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(MESSAGE_KEY).drop("batch_id")


def _tap_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("tbl", "kind", "op").agg(
        F.sum("n").cast("bigint").alias("n"), F.min("first_ktime").alias("first_ktime"),
        F.max("last_ktime").alias("last_ktime"))


def side_stores(spark: SparkSession, root: str) -> dict[str, BatchStore]:
    """The per-batch side tables of the sync: profile, quarantine, schema changes, row-key rejects."""
    return {
        "tap": BatchStore(spark, f"{root}/tap", TAP_SCHEMA, _tap_totals),
        "quarantine": BatchStore(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, _once_per_message),
        "schema_changes": BatchStore(spark, f"{root}/schema_changes", SCHEMA_CHANGE_SCHEMA, _once_per_message),
        "row_key_rejects": BatchStore(spark, f"{root}/row_key_rejects", KEYLESS_SCHEMA, _once_per_message),
    }


def change_store(spark: SparkSession, root: str) -> BatchStore:
    """Parsed changes of each data batch by source table, kept so that late rules can route them again."""
    return BatchStore(spark, f"{root}/changes", CHANGE_SCHEMA, _once_per_message, partition_by=["tbl"])


def _latest_by_origin(cells: DataFrame) -> DataFrame:
    """The winning write per cell among those of one source table and rule version."""
    won = cells.groupBy(*CELL_KEY, "tbl", "from_at").agg(
        F.max_by(F.struct("family", "value", "seq"), "seq").alias("w"), F.max("epoch").alias("epoch"))
    return won.select(*CELL_KEY, "tbl", "from_at", "w.*", "epoch")


def _valid(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Rows that no retraction has withdrawn."""
    taken = retraction_store(spark, root).batches().select(F.col("tbl").alias("_tbl"), "since", "retracted")
    match = F.expr("tbl = _tbl and from_at >= since and epoch < retracted")
    return rows.join(small_side(taken), match, "left_anti")


def retraction_store(spark: SparkSession, root: str) -> BatchStore:
    """Which rule versions' outputs were withdrawn: those of a source table that start at ``since`` or later."""
    return BatchStore(spark, f"{root}/retractions", RETRACTION_SCHEMA, lambda rows: rows)


def routed_cell_store(spark: SparkSession, root: str) -> BatchStore:
    """Cells with their origin; ``compact`` drops withdrawn ones and merges the rest."""
    return BatchStore(spark, f"{root}/cells", CELL_SCHEMA, lambda rows: _latest_by_origin(_valid(spark, root, rows)))


def _settled(spark: SparkSession, root: str) -> int:
    """The last rule batch whose late rules are applied, -1 before the first."""
    try:
        row = spark.read.schema("upto BIGINT").json(f"{root}/settled_rules").first()
    except AnalysisException:
        return -1
    return -1 if row is None else int(row["upto"])


def _newest_rules(spark: SparkSession, root: str) -> int:
    upto = rule_store(spark, root).batches().agg(F.max("batch_id")).first()[0]
    return -1 if upto is None else int(upto)


def _versions(spark: SparkSession, root: str, boot: DataFrame, upto: int) -> DataFrame:
    """Rule versions from the start-up rules and the rule batches up to one."""
    seen = rule_store(spark, root).batches().where(F.col("batch_id") <= upto).drop("batch_id")
    return rule_versions(rule_actions(boot, rules_first(rule_changes(seen), boot)))


def rules_first(changes: DataFrame, boot: DataFrame) -> DataFrame:
    """Rule changes of which op r rows count as start-up rules, where no others are given."""
    return changes if boot.limit(1).count() else changes.withColumn("rank", F.when(F.col("op") == "r", -1).otherwise(F.col("rank")))


def _output_id(epoch: int, batch: int) -> int:
    """Outputs in the order of rule batches, then data batches; batch -1 is the routing of earlier changes."""
    return (epoch + 1) << 32 | (batch + 1)


def _write_routed(spark: SparkSession, root: str, changes: DataFrame, versions: DataFrame, epoch: int, batch: int) -> None:
    """Route changes and write, or replace, what follows from their routes."""
    routed = with_row_key(route_live(changes, versions, "inner")).withColumn("epoch", F.lit(epoch).cast("bigint")).persist()
    side_stores(spark, root)["row_key_rejects"].write_batch(
        routed.where(F.col("key_status") != "ok").withColumn("reason", F.col("key_status")), _output_id(epoch, batch))
    src = routed.where(F.col("row_key").isNotNull()).select(
        "sink_table", "row_key", "family", "seq", "tbl", "from_at", "epoch", F.explode("after").alias("qualifier", "value"))
    routed_cell_store(spark, root).write_batch(_latest_by_origin(src), _output_id(epoch, batch))
    routed.unpersist()


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Source tables whose versions differ: ``since``, the start of the first such version, and ``differ_at``,
    the position from which routes differ."""
    def side(versions: DataFrame, name: str) -> DataFrame:
        return versions.select(F.col("source_table").alias("tbl"), F.col("from_at").alias("since"), F.col("to_at").alias(f"{name}_to"),
                               F.struct("sink_table", "sink_columns", "sink_family", "sink_row_key").alias(name))

    both = side(old, "old").join(side(new, "new"), ["tbl", "since"], "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    at = F.when(same, F.least("old_to", "new_to")).otherwise(F.col("since"))
    return both.where(~same | ~F.col("old_to").eqNullSafe(F.col("new_to"))).groupBy("tbl").agg(
        F.min("since").alias("since"), F.min(at).alias("differ_at"))


def apply_late_rules(spark: SparkSession, root: str, boot: DataFrame) -> int:
    """Route earlier changes again where rules that arrived after them govern them; returns the epoch.

    Replacements come first, then the retraction, then the note that both are
    done, so an interrupted pass is repeated whole.
    """
    settled, upto = _settled(spark, root), _newest_rules(spark, root)
    if upto > settled:
        versions, kept = _versions(spark, root, boot, upto), change_store(spark, root).batches()
        differ = small_side(_differences(_versions(spark, root, boot, settled), versions))
        late = kept.select("tbl", "seq").join(differ, "tbl").where("seq > differ_at").select("tbl", "since").distinct()
        late = small_side(late)  # a row for each source table of a rule
        if late.limit(1).count():
            again = kept.drop("batch_id").join(late, "tbl").where("seq > since").drop("since").dropDuplicates(MESSAGE_KEY)
            _write_routed(spark, root, again, versions, upto, -1)
            retraction_store(spark, root).write_batch(late.withColumn("retracted", F.lit(upto).cast("bigint")), upto)
        spark.createDataFrame([(upto,)], "upto BIGINT").coalesce(1).write.mode("overwrite").json(f"{root}/settled_rules")
    return upto


def run_sync_stream(changes: DataFrame, start_rules: DataFrame, root: str, checkpoint: str, compact: bool = False) -> None:
    """Apply rules that arrived late, then drain the change stream through the sync; restart-safe.

    Without start-up rules, op r rows of the rule feed take their place.  With
    ``compact`` the cells are merged into one snapshot at the end.
    """
    spark = changes.sparkSession
    sides, kept = side_stores(spark, root), change_store(spark, root)
    boot = pinned_rules(start_rules)
    epoch = apply_late_rules(spark, root, boot)
    versions = small_side(_versions(spark, root, boot, epoch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # dealt out by message before parsing, so that copies go and no task parses a whole file
        once = batch.repartition(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
        parsed = parse_envelopes(once, ("after",)).withColumn(
            "value", F.when(F.col("kind") == KIND_REJECT, F.col("value"))).persist()
        sides["tap"].write_batch(parsed.groupBy("tbl", "kind", "op").agg(
            F.count(F.lit(1)).alias("n"), F.min("ktime").alias("first_ktime"),
            F.max("ktime").alias("last_ktime")), batch_id)
        sides["quarantine"].write_batch(parsed.where(F.col("kind") == KIND_REJECT), batch_id)
        sides["schema_changes"].write_batch(parsed.where(F.col("kind") == KIND_SCHEMA), batch_id)
        ch = parsed.where(F.col("is_object") & F.col("op").isin("r", "c", "u")).select(
            *MESSAGE_KEY, "tbl", "op", "after", "seq")
        # changes first: whatever has cells can be routed again
        kept.write_batch(ch, batch_id)
        _write_routed(spark, root, ch, versions, epoch, batch_id)
        parsed.unpersist()

    drain(changes, handle, checkpoint)
    if compact:
        routed_cell_store(spark, root).compact()


def read_row_key_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Routed changes whose image lacks the row key of the rule in force."""
    return _once_per_message(_valid(spark, root, side_stores(spark, root)["row_key_rejects"].batches())).drop(*[f.name for f in ORIGIN])


def read_unrouted(spark: SparkSession, root: str, start_rules: DataFrame) -> DataFrame:
    """How many changes of each source table and op no rule governs, by all rules seen so far."""
    versions = _versions(spark, root, pinned_rules(start_rules), _newest_rules(spark, root))
    kept = change_store(spark, root).batches().select(*MESSAGE_KEY, "tbl", "op", "seq").dropDuplicates(MESSAGE_KEY)
    return route_live(kept, versions, "left").where("sink_table is null").groupBy("tbl", "op").agg(F.count("*").alias("n"))


def read_sync_cells(spark: SparkSession, root: str) -> DataFrame:
    """Visible cells: merged by position, with cells written before a table's last drop hidden."""
    seen = rule_store(spark, root).read()
    drops = (lifecycle_actions(rule_changes(seen)).where(F.col("action") == "drop")
             .groupBy("sink_table").agg(F.max("at").alias("dropped_at")))
    merged = latest_cells(_valid(spark, root, routed_cell_store(spark, root).raw()))
    return as_cell_view(hide_before(merged, small_side(drops), ["sink_table"], "dropped_at"))


def apply_sync_lifecycle(spark: SparkSession, root: str, database: str) -> list[tuple]:
    """Create and drop dimension tables in the catalog for every rule change seen so far."""
    actions = lifecycle_actions(rule_changes(rule_store(spark, root).read()))
    return apply_lifecycle(spark, actions, f"{root}/dimensions", database, f"{root}/catalog")


def write_dimensions(spark: SparkSession, root: str) -> str:
    """Write the visible cells with one folder per sink table under ``root/dimensions``.

    Only the folders of tables that have visible cells are replaced (dynamic
    partition overwrite), which is where the catalog tables point; the folder of
    a dropped table is left as it was, hidden by the drop.
    """
    path = f"{root}/dimensions"
    (read_sync_cells(spark, root).hint("rebalance", "sink_table").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("sink_table").parquet(path))
    return path
