"""Publishing to topics.

With broker options the rows go through Spark's Kafka sink.  Without a broker a
topic is a folder of Parquet files with the broker's message columns
(``topic, kpartition, koffset, ktime, key, value, headers``); each publish
writes its own sub-folder, so re-publishing the same unit of work (for example
one folder scan) replaces it instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from changeflow.operators.topics import start_condition

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()), T.StructField("ktime", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])


def publish_kafka(df: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Write ``key``/``value`` rows to a broker topic with Spark's Kafka sink."""
    writer = (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
              .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


class FileTopic:
    """A topic kept as Parquet files under ``root`` (one sub-folder per publish unit)."""

    def __init__(self, spark: SparkSession, root: str, name: str, partitions: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.partitions = partitions

    def _partition_of(self, key: Column) -> Column:
        return F.when(key.isNull(), F.pmod(F.spark_partition_id(), F.lit(self.partitions))).otherwise(
            F.pmod(F.xxhash64(key), F.lit(self.partitions))).cast("int")

    def _first_offset(self, unit: str) -> int:
        """Where a unit's offsets begin: where they began before, or behind all other units."""
        own = F.col("unit") == unit
        known = self.read().agg(F.min(F.when(own, F.col("koffset"))).alias("again"),
                                F.max(F.when(~own, F.col("koffset"))).alias("last")).first()
        if known.again is not None:
            return known.again
        return 0 if known.last is None else known.last + 1

    def publish(self, df: DataFrame, unit: str, headers: Column | None = None) -> None:
        """Publish ``key``/``value`` rows as unit ``unit``; a repeated unit replaces its messages.

        Offsets are increasing and unique (not dense) and go on behind those of
        earlier units; a repeated unit starts where it started before.
        """
        rows = df.select(
            F.lit(self.name).alias("topic"), self._partition_of(F.col("key")).alias("kpartition"),
            (F.lit(self._first_offset(unit)) + F.monotonically_increasing_id()).alias("koffset"),
            F.current_timestamp().alias("ktime"), F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            (headers if headers is not None else F.lit(None).cast("map<string,string>")).alias("headers"))
        rows.write.mode("overwrite").parquet(f"{self.root}/unit={unit}")

    def read(self, start="earliest") -> DataFrame:
        """Messages of the topic at or after ``start`` (earliest, latest or {partition: offset})."""
        schema = T.StructType(TOPIC_SCHEMA.fields + [T.StructField("unit", T.StringType())])
        try:
            df = self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        except AnalysisException:
            df = self.spark.createDataFrame([], schema)
        return df.where(start_condition(start))
