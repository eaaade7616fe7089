"""Plain table writes and reads used for side outputs (quarantine, rejects, reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table; with overwrite, a rerun replaces the same output."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with the schema it was written with, partition columns included.

    A declared schema keeps a partition value such as ``001`` as text, and an empty table readable.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(schema.names)
