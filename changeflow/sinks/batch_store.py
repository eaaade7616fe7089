"""A table made of per-batch folders, merged by position when read, and compacted.

Layout under ``root``::

    batches/batch_id=<n>/...      one folder per micro-batch, written with overwrite
    compacted/<id>/...            merged snapshots written by compaction
    pointer/version=<k>/          which snapshot readers use, and up to which batch

Writing a batch replaces that batch's folder, so a retried or repeated batch
overwrites its own output instead of adding rows.  Readers take the current
snapshot plus every batch after it and reduce them with the table's merge
function (for example latest cell by position), which makes the result
independent of batch sizes and arrival order.  Compaction writes a new
snapshot folder and only then publishes a new pointer version, so readers keep
using the old snapshot and batch folders until the switch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

POINTER_SCHEMA = "snapshot STRING, upto_batch BIGINT"


class BatchStore:
    """Per-batch folders plus compacted snapshots, read through a merge function."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.partition_by = partition_by or []

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batches/batch_id={int(batch_id)}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing any earlier attempt of the same batch."""
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.batch_path(batch_id))

    def _pointer(self):
        try:
            rows = (self.spark.read.schema(POINTER_SCHEMA + ", version BIGINT")
                    .option("basePath", f"{self.root}/pointer").json(f"{self.root}/pointer")
                    .orderBy(F.desc("version")).limit(1).collect())
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def _read(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", path)
        return reader.parquet(path)

    def batches(self, after: int | None = None) -> DataFrame:
        """Rows of all batch folders (with ``batch_id``), optionally only those after a batch."""
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            df = (self.spark.read.schema(schema).option("basePath", f"{self.root}/batches")
                  .parquet(f"{self.root}/batches"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return df if after is None else df.where(F.col("batch_id") > after)

    def raw(self) -> DataFrame:
        """Unmerged rows: current snapshot (batch_id -1) and later batches."""
        ptr = self._pointer()
        if ptr is None:
            return self.batches()
        snap = self._read(ptr["snapshot"]).withColumn("batch_id", F.lit(-1).cast("bigint"))
        return snap.unionByName(self.batches(ptr["upto_batch"]))

    def read(self) -> DataFrame:
        """The table as readers see it: snapshot and later batches, merged."""
        return self.merge(self.raw())

    def compact(self) -> str:
        """Merge everything into a new snapshot folder, then switch readers to it."""
        ptr = self._pointer()
        upto = self.batches().agg(F.max("batch_id")).first()[0]
        if upto is None:
            upto = ptr["upto_batch"] if ptr else -1
        snapshot = f"{self.root}/compacted/{uuid.uuid4().hex}"
        merged = self.merge(self.raw()).select(*self.schema.fieldNames())
        writer = merged.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(snapshot)
        version = (ptr["version"] + 1) if ptr else 1
        (self.spark.createDataFrame([(snapshot, int(upto))], POINTER_SCHEMA)
         .coalesce(1).write.mode("errorifexists").json(f"{self.root}/pointer/version={version}"))
        return snapshot
