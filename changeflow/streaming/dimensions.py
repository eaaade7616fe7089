"""Streaming dimension sync with start-up rules: per-batch latest cells, merged by position.

Each micro-batch parses its messages, routes them by the start-up rules (read
once when the job starts and broadcast), reduces them to the latest cell per
``(sink_table, row_key, family, qualifier)`` and writes those cells with their
position to its own batch folder.  Readers merge batches by highest position,
so a change that arrives after a higher-positioned change of the same cell
loses, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.dimensions import CELL_COLUMNS, as_cell_view, cell_writes, latest_cells
from changeflow.operators.envelope import parse_envelopes, row_changes
from changeflow.operators.joins import MAX_BROADCAST_ROWS
from changeflow.operators.routing import route_static, with_row_key
from changeflow.sinks.batch_store import BatchStore
from changeflow.sources.tables import spread_scan
from changeflow.streaming.runner import drain

SEQ = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("file_no", T.LongType()),
                    T.StructField("pos", T.LongType()), T.StructField("row", T.IntegerType())])
CELL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CELL_COLUMNS] + [T.StructField("seq", SEQ)])


def cell_store(spark: SparkSession, root: str) -> BatchStore:
    """Latest cells with positions, one folder per batch, merged by position when read."""
    return BatchStore(spark, root, CELL_SCHEMA, latest_cells)


def pinned_rules(rules: DataFrame) -> DataFrame:
    """The rules as read once and kept for every batch; large rule tables are read and joined by each batch."""
    rows = rules.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(rows) > MAX_BROADCAST_ROWS:
        return rules
    return F.broadcast(rules.sparkSession.createDataFrame(rows, rules.schema))


def batch_cells(batch: DataFrame, rules: DataFrame) -> DataFrame:
    """Reduced cells of one micro-batch of landed messages."""
    ch = row_changes(parse_envelopes(spread_scan(batch), ("after",)), ("r", "c", "u")).select("tbl", "op", "after", "seq")
    routed = with_row_key(route_static(ch, rules))
    return latest_cells(cell_writes(routed))


def run_dim_stream(stream: DataFrame, rules: DataFrame, store_root: str, checkpoint: str,
                   compact_every: int | None = None) -> BatchStore:
    """Drain the message stream into the cell store; restart-safe through the checkpoint.

    With ``compact_every`` the store is compacted after every that many batches,
    which bounds the number of batch folders readers merge.  A batch retried
    after a compaction that already covers it is ignored by readers.
    """
    spark = stream.sparkSession
    store = cell_store(spark, store_root)
    pinned = pinned_rules(rules)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch_cells(batch, pinned), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    drain(stream, handle, checkpoint)
    return store


def read_cells(spark: SparkSession, store_root: str) -> DataFrame:
    """Cell view of the dimension tables written by the stream."""
    return as_cell_view(cell_store(spark, store_root).read())


def read_cells_with_positions(spark: SparkSession, store_root: str) -> DataFrame:
    """Merged cells with the binlog position that wrote each one."""
    cells = cell_store(spark, store_root).read()
    return cells.select(*CELL_COLUMNS[:4], F.coalesce("value", F.lit("null")).alias("value"),
                        F.col("seq")["file_no"].alias("file_no"), F.col("seq")["pos"].alias("pos"),
                        F.col("seq")["row"].alias("row"))
