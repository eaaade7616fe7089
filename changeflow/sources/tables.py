"""Declared schemas and readers for the landed input tables.

Inputs are always read with a declared schema: a landed topic must not change
shape because one file happened to hold different types, and a declared schema
lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Messages of the change topics as landed from the broker.
CDC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("ktime", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Routing rules as read at job start.
DIM_RULES = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("sink_table", T.StringType()),
    T.StructField("sink_columns", T.StringType()),
    T.StructField("sink_family", T.StringType()),
    T.StructField("sink_row_key", T.StringType()),
    T.StructField("sink_extend", T.StringType()),
])

# Raw change lines of the rule table.
RULE_EVENTS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Application log files, one row per line.
LOG_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Periodic listings of the log folder.
LOG_LISTINGS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("scan_time", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("mtime", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

# Messages of plain topics (window table feed, app events).
TOPIC_MESSAGES = CDC_RECORDS

SCHEMAS = {
    "cdc_records": CDC_RECORDS,
    "dim_rules": DIM_RULES,
    "rule_events": RULE_EVENTS,
    "rule_records": CDC_RECORDS,
    "log_lines": LOG_LINES,
    "log_listings": LOG_LISTINGS,
    "topic_messages": TOPIC_MESSAGES,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Growing tables with the text column that later steps parse (the rule feed is
# configuration-sized and is left as it is).
PARSED_TABLES = {"cdc_records": "value", "log_lines": "line", "topic_messages": "value"}

# Up to this many parts, Spark writes a shuffle row by row and holds no rows in memory.
MAX_SPREAD_PARTS = 200
MESSAGES_PER_PART = 50_000


def spread_scan(df: DataFrame, text: str = "value") -> DataFrame:
    """Deal rows out by their text into parts of a bounded size.

    One task reads a whole Parquet row group, which may hold a large share of a
    landed table once its text is unpacked.  Parsing, and sorting what was parsed,
    would then take memory and time in proportion to that file.  Rows are hashed,
    not dealt in turn, because Spark sorts the rows of a task before dealing them.
    """
    parts = min(MAX_SPREAD_PARTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", parts, text)


def once_per_message(df: DataFrame, key: list[str], text: str = "value") -> DataFrame:
    """Messages that have a text, dealt out by it and without the copies, which agree in ``key`` and text.

    Copies meet in the same shuffle, so parsed rows need no other. Large tables get more
    parts than the session's shuffles have, so that one task sorts few messages.
    """
    messages = df.where(F.col(text).isNotNull())
    shuffle_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(MAX_SPREAD_PARTS, max(shuffle_parts, df.count() // MESSAGES_PER_PART))
    # without a number, adaptive execution may join small parts
    dealt = messages.repartition(text) if parts == shuffle_parts else messages.repartition(parts, text)
    return dealt.dropDuplicates([*key, text])


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread_scan(df, PARSED_TABLES[name]) if spread and name in PARSED_TABLES else df


def read_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the start-up rule table, accepting snake_case or camelCase column names."""
    from changeflow.operators.rules import normalise_rule_columns

    raw = spark.read.parquet(table_path(base_dir, "dim_rules"))
    return normalise_rule_columns(raw)
