"""Streaming audit log: flatten each micro-batch, upsert by change id, partition by date.

Each batch is reduced to one record per id (highest position, then offset) and
written to its own batch folder partitioned by the UTC date of ``ts``.  Readers
merge batches with the same rule, so a replayed batch changes nothing and the
result equals a one-shot upsert over the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.audit import AUDIT_COLUMNS, as_audit_record, audit_date, flatten, upsert_latest
from changeflow.operators.envelope import KIND_REJECT, KIND_SCHEMA, is_captured, parse_envelopes, row_changes
from changeflow.sinks.batch_store import BatchStore
from changeflow.sources.start import fixed_start_position
from changeflow.sources.tables import spread_scan
from changeflow.streaming.dimensions import SEQ
from changeflow.streaming.runner import drain
from changeflow.streaming.sync import side_stores

AUDIT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in AUDIT_COLUMNS] +
    [T.StructField("seq", SEQ), T.StructField("koffset", T.LongType()),
     T.StructField("kpartition", T.IntegerType()), T.StructField("topic", T.StringType()),
     T.StructField("dt", T.DateType())])


def merge_audit(df: DataFrame) -> DataFrame:
    """Upsert by id (highest position, then offset) and add the date partition."""
    return upsert_latest(df).withColumn("dt", audit_date(F.col("ts")))


def audit_store(spark: SparkSession, root: str) -> BatchStore:
    """The audit table as per-batch folders partitioned by date, merged by id when read."""
    return BatchStore(spark, root, AUDIT_SCHEMA, merge_audit, partition_by=["dt"])


def batch_audit(batch: DataFrame) -> DataFrame:
    """One micro-batch of landed messages as upserted audit records with their date."""
    ch = row_changes(parse_envelopes(spread_scan(batch)))
    return merge_audit(as_audit_record(flatten(ch)))


def run_audit_stream(stream: DataFrame, store_root: str, checkpoint: str,
                     compact_every: int | None = None) -> BatchStore:
    """Drain the topic into the audit table; with ``compact_every``, compact periodically."""
    store = audit_store(stream.sparkSession, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch_audit(batch), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    drain(stream, handle, checkpoint)
    return store


def run_audit_tail(stream: DataFrame, root: str, checkpoint: str, start: tuple[int, int],
                   databases: list[str], tables: list[str]) -> BatchStore:
    """Drain the topic into the audit table ``root/audit``, with only the listed tables' changes after a start.

    ``start`` is a binlog file number and position.  The first run stores it under
    ``root``, and later runs keep to it whatever they are given.  A change's position
    decides, not its arrival, and snapshot rows stay out.  Values that are not JSON
    objects and schema changes go to ``root/quarantine`` and ``root/schema_changes``.
    """
    spark = stream.sparkSession
    store, sides = audit_store(spark, f"{root}/audit"), side_stores(spark, root)
    file_no, pos = fixed_start_position(spark, root, start)
    after_start = F.struct("file_no", "pos") > F.struct(F.lit(file_no).cast("bigint"), F.lit(pos).cast("bigint"))
    audited = F.col("is_object") & F.col("op").isin("c", "u", "d") & after_start & is_captured(databases, tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # only what is written below is kept, and of the message text only what is set aside
        aside = F.col("kind").isin(KIND_REJECT, KIND_SCHEMA)
        parsed = parse_envelopes(spread_scan(batch)).where(aside | audited).withColumn(
            "value", F.when(F.col("kind") == KIND_REJECT, F.col("value"))).persist()
        sides["quarantine"].write_batch(parsed.where(F.col("kind") == KIND_REJECT), batch_id)
        sides["schema_changes"].write_batch(parsed.where(F.col("kind") == KIND_SCHEMA), batch_id)
        store.write_batch(merge_audit(as_audit_record(flatten(parsed.where(audited)))), batch_id)
        parsed.unpersist()

    drain(stream, handle, checkpoint)
    return store


def read_audit(spark: SparkSession, store_root: str) -> DataFrame:
    """The audit table as readers see it."""
    return audit_store(spark, store_root).read().select(*AUDIT_COLUMNS)
