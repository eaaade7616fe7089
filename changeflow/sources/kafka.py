"""Batch reads of broker topics with this library's message columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.topics import kafka_columns


def read_kafka(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
               ending_offsets: str = "latest", **options: str) -> DataFrame:
    """Read a topic range as a batch.  Offsets use the Kafka source's JSON syntax,
    e.g. ``{"t":{"0":42,"1":-2}}`` (-2 earliest, -1 latest)."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_columns(reader.load())
