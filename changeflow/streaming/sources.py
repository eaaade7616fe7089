"""Streaming sources: landed message folders, single landed tables, and broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.operators.topics import kafka_columns
from changeflow.sources.tables import SCHEMAS


def landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they land in ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream one landed table file of ``base_dir``.

    A file stream needs a folder or a glob; a one-character class in the glob
    matches exactly the table's file.
    """
    pattern = f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return landed_stream(spark, pattern, SCHEMAS[name])


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "earliest", pattern: bool = False, **options: str) -> DataFrame:
    """Stream broker topics (a comma-separated list, or a regex with ``pattern``) with this
    library's message columns."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribePattern" if pattern else "subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_columns(reader.load())
