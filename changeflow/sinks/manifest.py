"""Per-file stored times of the log shipper, kept as versioned tables that survive restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STATE_SCHEMA = "file_path STRING, stored_mtime TIMESTAMP, last_scan_time TIMESTAMP, last_scan_id BIGINT"


class FileManifest:
    """State versions under ``root/v<k>``, each committed by a marker under
    ``root/committed/version=<k>``; the highest committed version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current_version(self) -> int:
        try:
            df = (self.spark.read.schema("done BOOLEAN, version BIGINT")
                  .option("basePath", f"{self.root}/committed").json(f"{self.root}/committed"))
        except AnalysisException:
            return 0
        return df.agg(F.max("version")).first()[0] or 0

    def next_unit(self) -> str:
        return str(self._current_version() + 1)

    def current(self) -> tuple[DataFrame, tuple | None]:
        """Stored times (``file_path, stored_mtime``) and the last processed scan, if any,
        as (scan time in epoch microseconds, scan id)."""
        version = self._current_version()
        if version == 0:
            return self.spark.createDataFrame([], "file_path STRING, stored_mtime TIMESTAMP"), None
        state = self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/v{version}")
        last = state.select(F.unix_micros("last_scan_time").alias("t"), "last_scan_id").limit(1).collect()
        last_scan = (last[0]["t"], last[0]["last_scan_id"]) if last else None
        return state.select("file_path", "stored_mtime"), last_scan

    def advance(self, processed: DataFrame) -> None:
        """Fold the processed listings into a new version and commit it."""
        last = processed.agg(F.max(F.struct(F.unix_micros("scan_time").alias("t"), "scan_id")).alias("m")
                             ).first()["m"]
        if last is None:
            return
        state, _ = self.current()
        seen = processed.groupBy("file_path").agg(F.max("mtime").alias("stored_mtime"))
        merged = state.unionByName(seen).groupBy("file_path").agg(F.max("stored_mtime").alias("stored_mtime"))
        version = self._current_version() + 1
        (merged.select("file_path", "stored_mtime",
                       F.timestamp_micros(F.lit(last["t"]).cast("bigint")).alias("last_scan_time"),
                       F.lit(last["scan_id"]).cast("bigint").alias("last_scan_id"))
         .write.mode("overwrite").parquet(f"{self.root}/v{version}"))
        (self.spark.createDataFrame([(True,)], "done BOOLEAN").coalesce(1)
         .write.mode("overwrite").json(f"{self.root}/committed/version={version}"))
