"""Start positions that are fixed once per job and kept across restarts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def fixed_start_position(spark: SparkSession, state_dir: str,
                         default: tuple[int, int]) -> tuple[int, int]:
    """Return the stored (file_no, pos) start under ``state_dir``; store ``default`` on first use."""
    path = f"{state_dir.rstrip('/')}/start_position"
    try:
        row = spark.read.schema("file_no BIGINT, pos BIGINT").json(path).first()
    except AnalysisException:
        row = None
    if row is not None:
        return int(row["file_no"]), int(row["pos"])
    (spark.createDataFrame([default], "file_no BIGINT, pos BIGINT")
     .coalesce(1).write.mode("errorifexists").json(path))
    return default
