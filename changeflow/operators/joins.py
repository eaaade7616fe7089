"""Join helpers with an explicit size check on the broadcast side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule tables and rule versions stay far below this; above it the join shuffles instead.
MAX_BROADCAST_ROWS = 20_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    At most ``max_rows + 1`` rows are fetched.  When the side is small enough the
    fetched rows become a local relation, so the plan that produced them (for
    example the folding of a rule feed) runs once and the broadcast carries
    exactly what was checked.  A larger side is returned unchanged and the join
    shuffles (or AQE chooses at run time).
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
