"""JDBC reads of the rule table and of source tables for an initial snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.rules import normalise_rule_columns


def read_rules_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read the routing rule table; camelCase or snake_case column names are accepted."""
    return normalise_rule_columns(spark.read.jdbc(url, table, properties=properties))


def read_snapshot_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
                       lower_bound: int, upper_bound: int, num_partitions: int,
                       properties: dict[str, str]) -> DataFrame:
    """Read a source table in ``num_partitions`` parallel range queries on a numeric key."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
