"""Binlog positions as sortable column values.

A change's commit order is its binlog position: the numeric suffix of the
binlog file name, then the byte position, then the row inside a multi-row
event.  Snapshot rows (op ``r``) all carry the first position of the feed and
precede every change, so the sortable position puts a rank first: 0 for
snapshot rows, 1 for changes.  Arrival order (offsets, broker time) is never
used for ordering because late captures break it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_number(file_col: Column) -> Column:
    """Numeric suffix of a binlog file name (``mysql-bin.000042`` gives 42); NULL if none."""
    digits = F.regexp_extract(file_col, r"(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def op_rank(op_col: Column) -> Column:
    """0 for snapshot reads, 1 for every other operation."""
    return F.when(op_col == "r", F.lit(0)).otherwise(F.lit(1))


def position(op_col: Column, file_no: Column, pos: Column, row: Column) -> Column:
    """Sortable commit position: struct(rank, file_no, pos, row)."""
    return F.struct(op_rank(op_col).alias("rank"), file_no.alias("file_no"),
                    pos.alias("pos"), row.alias("row"))


def position_at(file_no: int, pos: int, row: int = 0, rank: int = 1) -> Column:
    """A literal position, for start positions and cut-offs."""
    return F.struct(F.lit(rank).alias("rank"), F.lit(file_no).cast("bigint").alias("file_no"),
                    F.lit(pos).cast("bigint").alias("pos"), F.lit(row).alias("row"))
