"""Application log files read straight from a folder, in growing-file or rotated-file mode.

Each file is read whole (``wholetext``) and split into lines, so every line
gets its 1-based number and byte offset inside its own file; a log file (one
host and day) is small enough to be one row.  Lines end with one newline; the
empty piece after the final newline is not a line.

* Rotated files: a file stream over the folder reads each file once, when first
  seen; later appends are ignored (:func:`log_folder_stream`).
* Growing files: a batch scan compares each file's modification time with the
  stored time of a manifest and re-reads changed files whole
  (:func:`changed_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_lines(files: DataFrame) -> DataFrame:
    """``file_path, value`` (whole file text) to ``file_path, line_no, byte_offset, line``."""
    pieces = files.select("file_path", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("i", "line"),
                          F.size(F.split(F.col("value"), "\n", -1)).alias("_n"),
                          F.col("value").endswith("\n").alias("_ends"))
    kept = pieces.where(~(F.col("_ends") & (F.col("i") == F.col("_n") - 1)))
    lengths = F.octet_length(F.col("line")) + F.lit(1)
    w = Window.partitionBy("file_path").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    return kept.select("file_path", (F.col("i") + 1).cast("bigint").alias("line_no"),
                       F.coalesce(F.sum(lengths).over(w), F.lit(0)).cast("bigint").alias("byte_offset"),
                       "line")


def read_log_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Whole files with their path and modification time."""
    df = spark.read.text(paths, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("mtime"), "value")


def log_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files (``file_path, value``) as they appear in ``folder``; each file is read once
    (rotated-file mode).  Split each micro-batch with :func:`split_lines`."""
    reader = spark.readStream.option("wholetext", True).format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_path"), "value")


def changed_files(spark: SparkSession, folder: str, stored: DataFrame) -> DataFrame:
    """Growing-file mode: whole files whose modification time is later than the stored one.

    ``stored`` holds ``file_path, stored_mtime`` (a manifest); unknown files are read.
    Returns ``file_path, mtime, line_no, byte_offset, line``.
    """
    files = read_log_files(spark, folder)
    fresh = files.join(stored, "file_path", "left").where(
        F.col("stored_mtime").isNull() | (F.col("mtime") > F.col("stored_mtime")))
    lines = split_lines(fresh.select("file_path", "value"))
    return lines.join(fresh.select("file_path", "mtime"), "file_path")
