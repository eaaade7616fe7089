"""Puts and deletes of single cells in dimension tables kept as one Parquet folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.dimensions import CELL_COLUMNS, CELL_KEY
from changeflow.operators.joins import small_side
from changeflow.sinks.tables import read_table_at

CELL_VIEW = T.StructType([T.StructField(c, T.StringType()) for c in CELL_COLUMNS])


def read_dimensions(spark: SparkSession, path: str) -> DataFrame:
    """Cells of all dimension tables under ``path``."""
    return read_table_at(spark, path, CELL_VIEW)


def apply_cell_edits(spark: SparkSession, path: str, edits: DataFrame, staging: str) -> None:
    """Apply puts and deletes (see :func:`changeflow.operators.repair.cell_edits`) to the tables under ``path``.

    Only tables with an edit are written again: first whole to ``staging``, an unused
    folder, then over their own folders.  The edits name final values, so applying
    them twice changes nothing.
    """
    touched = small_side(edits.select("sink_table").distinct())
    kept = read_dimensions(spark, path).join(touched, "sink_table", "left_semi").join(
        edits.select(*CELL_KEY), CELL_KEY, "left_anti")
    puts = edits.where("action = 'put'").select(*CELL_COLUMNS)
    kept.unionByName(puts).hint("rebalance", "sink_table").write.partitionBy("sink_table").parquet(staging)
    tables = read_dimensions(spark, staging)
    tables.hint("rebalance", "sink_table").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("sink_table").parquet(path)
    emptied = touched.join(tables.select("sink_table").distinct(), "sink_table", "left_anti")
    nothing = spark.createDataFrame([], CELL_VIEW).drop("sink_table")
    for row in emptied.toLocalIterator():  # at most one a rule
        nothing.write.mode("overwrite").parquet(f"{path}/sink_table={row['sink_table']}")
