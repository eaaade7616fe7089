"""Repair of dimension tables and the audit job that starts at a position."""

from __future__ import annotations

import tempfile
from changeflow.sources.tables import CDC_RECORDS, read_table
from changeflow.streaming.audit import read_audit, run_audit_tail
from changeflow.streaming.sources import landed_stream
from tests.conftest import rows_of


def test_audit_keeps_its_first_start_and_takes_late_changes(spark, feed):
    feed.change("r", "order_info", 1, after={"id": 1}, file_no=9)
    feed.change("c", "order_info", 5, after={"id": 2}, file_no=2, ts_ms=1)
    feed.change("c", "order_info", 9, after={"id": 3}, file_no=3, ts_ms=2)
    feed.message("not JSON")
    first = feed.write()
    later = type(feed)(spark)
    later.offset = 100
    later.change("u", "order_info", 8, after={"id": 4}, file_no=3, ts_ms=3)
    later.change("c", "order_info", 7, after={"id": 5}, file_no=2, ts_ms=4)
    later.change("c", "cart_info", 99, after={"id": 6}, file_no=3, ts_ms=5)
    root = tempfile.mkdtemp(prefix="audit-tail-")
    for base, start in ((first, (2, 7)), (later.write(), (9, 9))):
        read_table(spark, base, "cdc_records").write.mode("append").parquet(f"{root}/landing")
        run_audit_tail(landed_stream(spark, f"{root}/landing", CDC_RECORDS), root, f"{root}/ck", start,
                       ["store"], [r"store\.order_.*"])
    assert rows_of(read_audit(spark, f"{root}/audit"), "id", "op") == [("3_2", "CREATE"), ("4_3", "UPDATE")]
    assert spark.read.parquet(f"{root}/quarantine/batches").count() == 1
