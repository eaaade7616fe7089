"""Streaming source mirrors: each batch merged into one mirror table per source table.

Every batch is reduced to the latest change per (table, key), delete markers
included, and written to its batch folder partitioned by table.  Readers and
compaction merge by highest position and keep the markers, so an older change
delivered after a delete cannot revive the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.envelope import parse_envelopes, row_changes
from changeflow.operators.mirror import latest_per_key, mirror_store
from changeflow.sources.tables import spread_scan
from changeflow.streaming.runner import drain


def run_mirror_stream(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Drain the change stream into the mirror store, one batch folder per micro-batch."""
    store = mirror_store(stream.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ch = row_changes(parse_envelopes(spread_scan(batch), ("after",))).select(
            "tbl", "key", "op", "after", "seq", "file_no", "pos")
        store.write_batch(latest_per_key(ch), batch_id)

    drain(stream, handle, checkpoint)


def read_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Current rows: the latest change per key unless it is a delete."""
    return mirror_store(spark, root).read().where(F.col("last_op") != "d").select(
        "tbl", "key", "image", "last_op", "file_no", "pos")
