"""Find holes in the captured history of source rows.

Each change says how its row looked before it.  If that is not how the previous
change left the row, changes in between were lost.  Changes are compared with the
one before them inside chunks of a row's history, and the first one of a chunk with
the last one of the chunk before, so that a row that changes all the time is
followed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW = ["tbl", "key"]


def _differs(before: Column, previous: Column) -> Column:
    """True if a column that both images have holds another value; NULL equals NULL."""
    entries = F.map_entries(before)
    other = F.exists(entries, lambda e: F.map_contains_key(previous, e["key"])
                     & ~e["value"].eqNullSafe(F.try_element_at(previous, e["key"])))
    # images mostly continue unchanged, which one comparison settles
    return F.when(entries == F.map_entries(previous), False).otherwise(F.coalesce(other, F.lit(False)))


def broken_continuity(changes: DataFrame) -> DataFrame:
    """Changes that do not continue from the previous change of their source row, with the ``reason``.

    ``changes`` has ``tbl, key, op, seq, before, after``; changes of a row with equal
    positions are copies of one change.  ``unseen``: an update or delete of a row that
    is not known to exist; ``exists``: a create of a row that does; ``differs``: the
    image before the change is not the one that the previous change left.
    """
    state = F.struct("op", "after")
    chunked = changes.withColumn("_chunk", F.struct("seq.rank", "seq.file_no"))
    within = Window.partitionBy(*ROW, "_chunk").orderBy("seq")
    own = chunked.select(*ROW, "_chunk", "op", "seq", "before", F.lag("seq").over(within).alias("_last_seq"),
                         F.lag(state).over(within).alias("_last"))
    ends = chunked.groupBy(*ROW, "_chunk").agg(F.max_by(state, "seq").alias("_end"))
    earlier = ends.select(*ROW, "_chunk", F.lag("_end").over(Window.partitionBy(*ROW).orderBy("_chunk")).alias("_carry"))
    both = own.where(F.col("_last_seq").isNull() | (F.col("_last_seq") != F.col("seq"))).join(earlier, [*ROW, "_chunk"])
    last = F.coalesce("_last", "_carry")
    gone = last.isNull() | (last["op"] == "d")
    continues = F.col("op").isin("u", "d")
    reason = (F.when(continues & gone, "unseen").when((F.col("op") == "c") & ~gone, "exists")
              .when(continues & _differs(F.col("before"), last["after"]), "differs"))
    return both.select(*ROW, "seq.file_no", "seq.pos", "seq.row", "op", reason.alias("reason")).where("reason is not null")
