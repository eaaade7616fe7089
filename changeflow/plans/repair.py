"""Repair of dimension tables that rule changes without backfill and ignored deletes left wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.repair import cell_edits
from changeflow.operators.rules import current_rules
from changeflow.plans.common import utc, versions
from changeflow.plans.dimensions import cells_after_deletes
from changeflow.plans.jobs import run_dim_sync
from changeflow.session import fresh_dir
from changeflow.sinks.dimensions import apply_cell_edits, read_dimensions
from changeflow.sinks.tables import read_table_at, write_table


def due_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cells that the whole feed gives under the rules in force today, without rows deleted at the source."""
    return cells_after_deletes(spark, base_dir, current_rules(versions(spark, base_dir)).where("sink_table is not null"))


def repair_dimensions(spark: SparkSession, dimensions: str, due: DataFrame, out_dir: str) -> DataFrame:
    """Make the tables under ``dimensions`` hold exactly the cells ``due``; returns the edits that this took.

    The cells due and the edits are written under ``out_dir``, an unused folder, before
    any table changes.  A run that was stopped is followed by a new one, which finds
    what is left to do; on repaired tables it finds nothing.
    """
    write_table(due, f"{out_dir}/due")
    edits = cell_edits(read_dimensions(spark, dimensions), read_table_at(spark, f"{out_dir}/due", due.schema))
    write_table(edits, f"{out_dir}/edits")
    edits = read_table_at(spark, f"{out_dir}/edits", edits.schema)
    if not edits.isEmpty():
        apply_cell_edits(spark, dimensions, edits, f"{out_dir}/tables")
    return edits


def dim_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync the dimensions as the running job does, then repair them; returns the puts and deletes applied."""
    utc(spark)
    root = fresh_dir(spark, "dim-repair")
    run_dim_sync(spark, base_dir, f"{root}/sync", "changeflow_repair")
    return repair_dimensions(spark, f"{root}/sync/dimensions", due_cells(spark, base_dir), f"{root}/repair")
