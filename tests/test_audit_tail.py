"""The audit job from a start position on keeps only what it writes."""

from __future__ import annotations

from changeflow.session import fresh_dir
from changeflow.sources.tables import CDC_RECORDS
from changeflow.streaming.audit import read_audit, run_audit_tail
from changeflow.streaming.sources import landed_stream


def test_messages_that_are_not_audited_are_not_kept_in_memory(spark, monkeypatch):
    # messages made up for the test: one change is audited, one is of another table, one is not JSON
    change = '{"op":"c","after":{"id":1},"ts_ms":5,"source":{"db":"store","table":"%s","file":"b.000009","pos":%d,"row":0}}'
    values = [change % ("order_info", 9), *[change % ("user_info", 10 + i) for i in range(50)], "not json"]
    root, kept = fresh_dir(spark, "audit-tail-test"), []
    rows = [(f"s.store.t{i}", 0, i, None, '{"id":1}', v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, CDC_RECORDS).write.parquet(f"{root}/landing")
    frame = type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.count()) or persist(df, *level))
    run_audit_tail(landed_stream(spark, f"{root}/landing", CDC_RECORDS), root, f"{root}/ck", (1, 0), ["store"], [r"store\.order_.*"])
    assert [r["id"] for r in read_audit(spark, f"{root}/audit").collect()] == ["1_5"]
    assert spark.read.parquet(f"{root}/quarantine").where("value = 'not json'").count() == 1
    assert kept == [2]
