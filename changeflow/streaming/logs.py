"""Streaming pick-up of new log files, each file read once.

A file stream lists the log folder at every trigger and reads only files it
has not recorded in its checkpoint, so a file is read once, when first seen,
and later appends to it are ignored (rotated-file mode).  Each batch's lines
go to the batch's own folder, so a replayed batch does not deliver twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.sinks.batch_store import BatchStore
from changeflow.streaming.runner import drain

LINE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                            T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])


def _once(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["file_path", "line_no"]).drop("batch_id")


def line_store(spark: SparkSession, root: str) -> BatchStore:
    """Delivered log lines, one folder per batch, each line once when read."""
    return BatchStore(spark, root, LINE_SCHEMA, _once)


def run_log_pickup(lines: DataFrame, store_root: str, checkpoint: str) -> BatchStore:
    """Deliver the lines of newly seen files (``file_path, line_no, line``) once each."""
    store = line_store(lines.sparkSession, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.select("file_path", "line_no", "line"), batch_id)

    drain(lines, handle, checkpoint)
    return store


def run_log_file_pickup(spark: SparkSession, folder: str, store_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> BatchStore:
    """Rotated-file pick-up straight from a log folder: new files are read whole, once,
    split into numbered lines per micro-batch, and delivered once each."""
    from changeflow.sources.logfiles import log_folder_stream, split_lines

    store = line_store(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(split_lines(batch).select("file_path", "line_no", "line"), batch_id)

    drain(log_folder_stream(spark, folder, max_files_per_trigger), handle, checkpoint)
    return store


def read_lines(spark: SparkSession, store_root: str) -> DataFrame:
    """The delivered log lines."""
    return line_store(spark, store_root).read()
