"""Create and drop dimension tables in the Spark catalog, in rule-feed order, idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSION_COLUMNS = "row_key STRING, family STRING, qualifier STRING, value STRING"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def apply_lifecycle(spark: SparkSession, actions: DataFrame, dims_root: str, database: str,
                    catalog_root: str) -> list[tuple]:
    """Bring the catalog to the state that ordered create/drop actions lead to.

    Only the last action of each sink table counts, so the driver sees one row per
    table however long the history of rules is.  Tables are external Parquet
    tables over ``dims_root/sink_table=<name>``: a drop leaves the files, and a run
    into a new folder moves the table there.  Returns the actions applied.
    """
    last = (actions.where("sink_table is not null").groupBy("sink_table")
            .agg(F.max(F.struct("step", "action")).alias("last")).select("last.*", "sink_table"))
    rows = last.orderBy("step").toLocalIterator()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{catalog_root}'")
    done = []
    for row in rows:
        table = f"{_quote(database)}.{_quote(row['sink_table'])}"
        if row["action"] == "create":
            location = f"{dims_root}/sink_table={row['sink_table']}".replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({DIMENSION_COLUMNS}) USING parquet "
                      f"LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        done.append((row["step"], row["action"], row["sink_table"]))
    return done
