"""Streaming jobs equal their batch queries across waves, restarts and repeated batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.plans import audit, jobs, topics, windows
from changeflow.plans.common import start_rules
from changeflow.sources.tables import CDC_RECORDS, RULE_EVENTS, TOPIC_MESSAGES, read_table
from changeflow.streaming.audit import read_audit, run_audit_stream
from changeflow.streaming.dimensions import batch_cells, cell_store, pinned_rules, read_cells, run_dim_stream
from changeflow.streaming.routing import run_rule_stream
from changeflow.streaming.sources import landed_stream
from changeflow.streaming.sync import read_row_key_rejects, read_sync_cells, read_unrouted, routed_cell_store, run_sync_stream
from changeflow.streaming.topics import read_target, run_topic_load
from changeflow.streaming.windows import read_windows, run_cart_window_stream
from tests.conftest import rows_of, rule_image


def land(df, landing, n_files):
    df.repartition(n_files).write.mode("append").parquet(landing)


def waves(df, n=3):
    """Split rows into ``n`` waves by broker time."""
    ordered = df.withColumn("_w", F.ntile(n).over(Window.orderBy("ktime", "koffset")))
    return [ordered.where(F.col("_w") == i).drop("_w") for i in range(1, n + 1)]


def test_rules_that_arrive_after_their_changes(spark, feed):
    feed.rule("a", "dim_a")
    feed.change("c", "a", 10, after={"id": 1, "v": "old"})
    feed.change("u", "a", 30, after={"id": 1, "v": "new"})
    feed.change("c", "b", 40, after={"id": 2})
    feed.change("c", "c", 50, after={"id": 3})
    feed.rule_change("c", 20, after=rule_image("a", "dim_a2"))
    feed.rule_change("c", 35, after=rule_image("b", "dim_b"))
    base, root = feed.write(), tempfile.mkdtemp(prefix="late-rules-")

    def sync():
        run_sync_stream(landed_stream(spark, f"{root}/landing", CDC_RECORDS), start_rules(spark, base), root, f"{root}/ck")
        return rows_of(read_sync_cells(spark, root), "sink_table", "row_key", "qualifier", "value")

    land(read_table(spark, base, "cdc_records"), f"{root}/landing", 1)
    assert sync() == [("dim_a", "1", "id", "1"), ("dim_a", "1", "v", "new")]
    land(read_table(spark, base, "rule_events"), f"{root}/rules", 1)
    run_rule_stream(landed_stream(spark, f"{root}/rules", RULE_EVENTS), root, f"{root}/ck_rules")
    want = [("dim_a", "1", "id", "1"), ("dim_a", "1", "v", "old"), ("dim_a2", "1", "id", "1"),
            ("dim_a2", "1", "v", "new"), ("dim_b", "2", "id", "2")]
    assert sync() == want == sync()
    assert rows_of(jobs.dim_sync_job(spark, base), "sink_table", "row_key", "qualifier", "value") == want
    assert rows_of(read_unrouted(spark, root, start_rules(spark, base)), "tbl", "n") == [("c", 1)]


def test_late_rules_uncover_older_cells_after_compaction(spark, feed):
    """Two source tables write one dimension row; a late rule takes the newer one away."""
    feed.change("r", "a", 4, after={"id": 1, "v": "from a"})
    feed.change("c", "b", 20, after={"id": 1, "v": "from b"})
    feed.change("c", "b", 40, after={"no": 9, "v": "later"})
    feed.change("c", "a", 60, after={"id": 2, "v": "hidden by the drop"})
    data = read_table(spark, feed.write(), "cdc_records")
    rules = type(feed)(spark)
    rules.rule_change("r", 4, after=rule_image("a", "dim_x"))
    rules.rule_change("c", 10, after=rule_image("b", "dim_x"))
    rules.rule_change("u", 15, before=rule_image("b", "dim_y"), after=rule_image("b", "dim_z"))
    rules.rule_change("u", 30, before=rule_image("b", "dim_z"), after=rule_image("b", "dim_z", row_key="no"))
    rules.rule_change("u", 70, before=rule_image("a", "dim_x"), after=rule_image("a", "dim_w"))
    lines = read_table(spark, rules.write(), "rule_events")
    none, root = start_rules(spark, rules.dir), tempfile.mkdtemp(prefix="retractions-")
    land(data, f"{root}/landing", 2)

    def sync(*arriving):
        land(lines.where(F.col("line_no").isin(*arriving)), f"{root}/rules", 1)
        run_rule_stream(landed_stream(spark, f"{root}/rules", RULE_EVENTS), root, f"{root}/ck_rules")
        run_sync_stream(landed_stream(spark, f"{root}/landing", CDC_RECORDS), none, root, f"{root}/ck", compact=True)
        cells = read_sync_cells(spark, root).where("qualifier = 'v'")
        return rows_of(cells, "sink_table", "row_key", "value")

    assert sync(1, 2) == [("dim_x", "1", "from b"), ("dim_x", "2", "hidden by the drop")]
    assert rows_of(read_row_key_rejects(spark, root), "koffset") == [(3,)]
    assert sync(3) == [("dim_x", "1", "from a"), ("dim_x", "2", "hidden by the drop"), ("dim_z", "1", "from b")]
    assert sync(4) == [("dim_x", "1", "from a"), ("dim_x", "2", "hidden by the drop"), ("dim_z", "9", "later")]
    assert rows_of(read_row_key_rejects(spark, root), "koffset") == []
    assert sync(5) == [("dim_z", "9", "later")]
    before = routed_cell_store(spark, root).raw().count()
    assert sync(5) == [("dim_z", "9", "later")]  # the same rule again
    assert routed_cell_store(spark, root).raw().count() == before


def test_late_lower_position_loses(spark, feed):
    feed.rule("base_trademark", "dim_base_trademark", "id,tm_name")
    feed.change("u", "base_trademark", 20, after={"id": 1, "tm_name": "new"})
    feed.change("c", "base_trademark", 10, after={"id": 1, "tm_name": "old"})
    base = feed.write()
    root = tempfile.mkdtemp(prefix="late-")
    records = read_table(spark, base, "cdc_records")
    for off in (1, 2):
        land(records.where(F.col("koffset") == off), f"{root}/landing", 1)
        run_dim_stream(landed_stream(spark, f"{root}/landing", CDC_RECORDS), start_rules(spark, base),
                       f"{root}/cells", f"{root}/ck")
    got = rows_of(read_cells(spark, f"{root}/cells"), "qualifier", "value")
    assert got == [("id", "1"), ("tm_name", "new")]


def test_audit_stream_equals_upsert(spark, sf0001):
    root = tempfile.mkdtemp(prefix="auditstream-")
    for part in waves(read_table(spark, sf0001, "cdc_records")):
        land(part, f"{root}/landing", 2)
        run_audit_stream(landed_stream(spark, f"{root}/landing", CDC_RECORDS, 1), f"{root}/t", f"{root}/ck",
                         compact_every=3)
    cols = ["id", "op", "db_name", "log_before", "log_after", "t_name", "ts"]
    assert rows_of(read_audit(spark, f"{root}/t"), *cols) == rows_of(audit.audit_upsert(spark, sf0001), *cols)


def test_cart_window_stream_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cartstream-")
    for part in waves(read_table(spark, sf0001, "cdc_records")):
        land(part, f"{root}/landing", 2)
        run_cart_window_stream(landed_stream(spark, f"{root}/landing", CDC_RECORDS, 1), f"{root}/w", f"{root}/ck")
    cols = ["stt", "edt", "cur_date", "cart_add_uu_ct"]
    assert rows_of(read_windows(spark, f"{root}/w"), *cols) == rows_of(windows.cart_add_uu_window(spark, sf0001), *cols)


def test_topic_load_restart_neither_adds_nor_loses(spark, sf0001):
    root = tempfile.mkdtemp(prefix="topicload-")
    msgs = read_table(spark, sf0001, "topic_messages")
    for part in waves(msgs, 2):
        land(part, f"{root}/landing", 2)
        run_topic_load(landed_stream(spark, f"{root}/landing", TOPIC_MESSAGES, 1), f"{root}/t", f"{root}/ck")
    run_topic_load(landed_stream(spark, f"{root}/landing", TOPIC_MESSAGES, 1), f"{root}/t", f"{root}/ck")
    cols = ["kpartition", "koffset", "stt", "edt", "cur_date", "cart_add_uu_ct"]
    assert rows_of(read_target(spark, f"{root}/t"), *cols) == rows_of(topics.jsonl_load(spark, sf0001), *cols)


def test_mirror_keeps_deletes_against_late_older_changes(spark, feed):
    from changeflow.streaming.mirror import read_mirror, run_mirror_stream

    feed.change("c", "item", 10, after={"id": 1, "v": "a"})
    feed.change("d", "item", 30, before={"id": 1, "v": "b"})
    feed.change("u", "item", 20, before={"id": 1, "v": "a"}, after={"id": 1, "v": "b"})
    feed.change("c", "item", 40, after={"id": 2, "v": "x"})
    base = feed.write()
    root = tempfile.mkdtemp(prefix="mirror-")
    records = read_table(spark, base, "cdc_records")
    for offsets in ((1, 2), (3,), (4,)):
        land(records.where(F.col("koffset").isin(*offsets)), f"{root}/landing", 1)
        run_mirror_stream(landed_stream(spark, f"{root}/landing", CDC_RECORDS), f"{root}/m", f"{root}/ck")
        if offsets == (1, 2):
            from changeflow.operators.mirror import mirror_store
            mirror_store(spark, f"{root}/m").compact()
    got = [(r["key"], r["image"]["v"]) for r in read_mirror(spark, f"{root}/m").collect()]
    assert got == [('{"id": 2}', "x")]


def test_compaction_switches_readers_to_the_snapshot(spark, sf0001):
    root = tempfile.mkdtemp(prefix="compact-")
    rules = pinned_rules(start_rules(spark, sf0001))
    store = cell_store(spark, f"{root}/cells")
    store.write_batch(batch_cells(read_table(spark, sf0001, "cdc_records"), rules), 0)
    snapshot = store.compact()
    assert store._pointer()["snapshot"] == snapshot and store._pointer()["upto_batch"] == 0
    raw = store.raw()
    assert raw.where(F.col("batch_id") == 0).count() == 0 and raw.count() == store.read().count()


def test_change_stream_profile_equals_batch(spark, sf0001):
    from changeflow.plans import cdc
    from changeflow.streaming.topics import run_cdc_tap

    root = tempfile.mkdtemp(prefix="cdctap-")
    for part in waves(read_table(spark, sf0001, "cdc_records")):
        land(part, f"{root}/landing", 2)
        run_cdc_tap(landed_stream(spark, f"{root}/landing", CDC_RECORDS, 1), f"{root}/result", f"{root}/ck")
    cols = ["topic", "kind", "tbl", "op", "n", "first_ktime", "last_ktime"]
    assert rows_of(spark.read.parquet(f"{root}/result"), *cols) == rows_of(cdc.cdc_tap(spark, sf0001), *cols)
