"""Hand-built feeds (made up for the tests) exercising each documented decision."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from changeflow.operators.envelope import parse_envelopes
from changeflow.plans import audit, cdc, config, jobs, routing
from changeflow.sinks.catalog import apply_lifecycle
from changeflow.sinks.tables import read_table_at, write_table
from changeflow.sinks.topics import FileTopic
from tests.conftest import rule_image, rows_of

TM_RULE = ("base_trademark", "dim_base_trademark", "id,tm_name")


def trademark_feed(feed):
    feed.rule(*TM_RULE)
    feed.change("r", "base_trademark", 1, after={"id": 1, "tm_name": "A", "logo": "a.png"})
    feed.change("c", "base_trademark", 2, after={"id": 2, "tm_name": "B", "logo": None})
    feed.change("u", "base_trademark", 3, before={"id": 1, "tm_name": "A", "logo": "a.png"},
                after={"id": 1, "tm_name": "A2"})
    feed.change("d", "base_trademark", 4, before={"id": 2, "tm_name": "B", "logo": None})
    feed.change("c", "cart_info", 5, after={"id": 1})
    feed.change("c", "base_trademark", 6, after={"tm_name": "C"})
    schema_change = {"source": {"db": "store", "table": "base_trademark", "file": "mysql-bin.000001",
                                "pos": 7, "row": 0, "ts_ms": 1793577600000},
                     "historyRecord": json.dumps({"ddl": "ALTER TABLE base_trademark ADD logo2 INT"})}
    feed.message(json.dumps(schema_change), topic="srv")
    # deliberately malformed value, made up for the test
    feed.message("{bad")
    return feed.write()


def test_side_outputs_of_the_feed(spark, feed):
    base = trademark_feed(feed)
    kinds = rows_of(cdc.cdc_classify(spark, base).groupBy("kind").count(), "kind", "count")
    assert dict(kinds) == {"change": 6, "schema_change": 1, "reject": 1}
    assert rows_of(routing.route_unrouted(spark, base), "tbl", "op", "n") == [("cart_info", "c", 1)]
    rejects = routing.row_key_rejects(spark, base).collect()
    assert [(r["sink_table"], r["reason"]) for r in rejects] == [("dim_base_trademark", "missing")]
    ddl = cdc.cdc_schema_changes(spark, base).collect()
    assert [r["ddl"] for r in ddl] == ["ALTER TABLE base_trademark ADD logo2 INT"]


def rule_change_feed(feed):
    feed.rule_change("r", 10, after=rule_image("t1", "dim_a"))
    feed.rule_change("c", 20, after=rule_image("t2", "dim_b"))
    feed.rule_change("u", 30, before=rule_image("t1", "dim_a"), after=rule_image("t1", "dim_a2"))
    feed.rule_change("d", 40, before=rule_image("t2", "dim_b"))
    # a truncated rule line, made up for the test
    feed.rule_line('{"before":{"source_table":"t3"')
    for pos, table in [(15, "t2"), (25, "t1"), (35, "t1"), (45, "t2")]:
        feed.change("c", table, pos, after={"id": pos, "v": "x"})
    return feed.write()


def test_rule_lifecycle_order(spark, feed):
    base = rule_change_feed(feed)
    got = rows_of(config.config_lifecycle(spark, base), "step", "action", "sink_table")
    assert got == [(1, "create", "dim_a"), (2, "create", "dim_b"), (3, "drop", "dim_a"),
                   (4, "create", "dim_a2"), (5, "drop", "dim_b")]


def test_rules_in_force_at_the_end(spark, feed):
    base = rule_change_feed(feed)
    assert rows_of(config.config_current(spark, base), "source_table", "sink_table") == [("t1", "dim_a2")]


def test_rule_versions(spark, feed):
    base = rule_change_feed(feed)
    got = rows_of(config.config_history(spark, base), "source_table", "sink_table", "from_pos", "to_pos")
    assert got == [("t1", "dim_a", 4, 30), ("t1", "dim_a2", 30, None), ("t2", "dim_b", 20, 40)]


def test_live_routing_follows_rule_positions(spark, feed):
    base = rule_change_feed(feed)
    got = {r["koffset"]: r["sink_table"] for r in routing.route_live(spark, base).collect()}
    by_pos = dict(zip([15, 25, 35, 45], sorted(got)))
    assert [got[by_pos[p]] for p in (15, 25, 35, 45)] == [None, "dim_a", "dim_a2", None]


def test_sync_job_hides_cells_of_dropped_tables(spark, feed):
    base = rule_change_feed(feed)
    got = rows_of(jobs.dim_sync_job(spark, base), "sink_table", "row_key", "qualifier")
    assert got == [("dim_a2", "35", "id"), ("dim_a2", "35", "v")]


def test_rule_feed_lines_are_classified(spark, feed):
    base = rule_change_feed(feed)
    kinds = [r["kind"] for r in config.rule_feed_parse(spark, base).orderBy("line_no").collect()]
    assert kinds == ["change"] * 4 + ["reject"]


def test_bootstrap_rejects_repeated_rules(spark, feed):
    feed.rule("a", "dim_a", "id,x,")
    feed.rule("a", "dim_b", "id")
    base = feed.write()
    with pytest.raises(Exception, match="repeated rule"):
        config.config_bootstrap(spark, base).collect()


def test_bootstrap_normalises_columns(spark, feed):
    feed.rule("a", "dim_a", "id, x,,y,", family=None)
    base = feed.write()
    row = config.config_bootstrap(spark, base).first()
    assert row["columns"] == ["id", " x", "y"] and row["sink_family"] == "info"


def audit_feed(feed):
    feed.change("c", "item", 1, key='{"id":7}', after={"n": None, "id": 7}, topic="srv.shop.item", db="shop")
    feed.change("c", "item", 2, key='{"order_id":7,"sku_id":9}', after={"a": 1}, topic="a.b", ts_ms=2000)
    feed.change("c", "item", 3, key='{"z":7,"a":9}', after={"a": 1}, topic="a.b.c.d", ts_ms=3000)
    feed.change("c", "item", 4, key=None, after={"a": 1}, ts_ms=4000)
    # equal key and capture time at two positions
    feed.change("u", "item", 5, key='{"id":8}', after={"v": 1}, ts_ms=5000)
    feed.change("u", "item", 6, key='{"id":8}', after={"v": 2}, ts_ms=5000)
    return feed.write()


def test_audit_flatten_records(spark, feed):
    base = audit_feed(feed)
    recs = {r["id"]: r for r in audit.audit_flatten(spark, base).collect()}
    first = recs["7_1000"]
    assert (first["op"], first["database"], first["tableName"], first["before"], first["after"], first["ts"]) == \
        ("CREATE", "shop", "item", None, "{id=7, n=null}", "1000")
    assert recs["7,9_2000"]["database"] is None and recs["7,9_2000"]["tableName"] is None
    assert "7,9_3000" in recs and "null_4000" in recs


def test_audit_upsert_and_unique_ids(spark, feed):
    base = audit_feed(feed)
    up = {r["id"]: r for r in audit.audit_upsert(spark, base).collect()}
    assert up["8_5000"]["log_after"] == "{v=2}"
    uniq = [r["id"] for r in audit.audit_unique_ids(spark, base).collect() if r["id"].startswith("8_5000")]
    assert sorted(uniq) == ["8_5000_store.item_1:5:0", "8_5000_store.item_1:6:0"]
    coll = rows_of(audit.audit_id_collisions(spark, base), "id", "n_changes", "n_tables")
    assert coll == [("8_5000", 2, 1)]


def test_audit_conform_requires_seven_columns(spark, feed):
    from pyspark.sql import types as T
    base = audit_feed(feed)
    with pytest.raises(ValueError):
        audit.audit_conform(spark, base, T.StructType([T.StructField("a", T.StringType())]))
    out = audit.audit_conform(spark, base)
    assert dict(out.dtypes)["event_ms"] == "bigint"


def test_snapshot_tail_drops_changes_up_to_the_snapshot_position(spark, feed):
    feed.change("r", "item", 4, after={"id": 1}, file_no=5)
    feed.change("u", "item", 3, after={"id": 1}, file_no=5)
    feed.change("c", "item", 9, after={"id": 2}, file_no=5)
    feed.change("c", "item", 2, after={"id": 3}, file_no=6)
    base = feed.write()
    got = rows_of(cdc.cdc_snapshot_tail(spark, base), "koffset", "op", "seq")
    assert got == [(1, "r", 0), (3, "c", 1), (4, "c", 2)]


def test_route_targets_with_and_without_namespace(spark, feed):
    feed.rule(*TM_RULE)
    feed.change("c", "base_trademark", 2, after={"id": 5, "tm_name": "B"})
    base = feed.write()
    assert [r["target"] for r in routing.route_static(spark, base).collect()] == ["dim_base_trademark"]
    got = routing.route_static(spark, base, namespace="retail").collect()
    assert [(r["target"], r["row_key"]) for r in got] == [("retail:dim_base_trademark", "5")]


def test_capture_filter_is_anchored_and_case_sensitive(spark, feed):
    feed.change("c", "cart_info", 1, after={"id": 1}, db="store")
    feed.change("c", "Cart_info", 2, after={"id": 2}, db="store")
    feed.change("c", "cart_info", 3, after={"id": 3}, db="store2")
    feed.change("c", "order_info", 4, after={"id": 4}, db="store")
    base = feed.write()

    def tables(dbs, tbls):
        return rows_of(cdc.cdc_capture_filter(spark, base, dbs, tbls), "db", "tbl")

    assert tables(["store"], [r"store\.(cart|order)_.*"]) == [("store", "cart_info"), ("store", "order_info")]
    assert tables([], []) == [("store", "Cart_info"), ("store", "cart_info"), ("store", "order_info"),
                              ("store2", "cart_info")]
    assert tables(["store"], [r"store\.cart"]) == []


def test_only_json_objects_are_changes(spark):
    good = '{"op":"c","after":{"id":1}}'
    values = [good, good + " \n", good + " garbage", good.replace('"', "'"), f"[{good}]", good[:-1]]  # made up
    rows = spark.createDataFrame([(i, "t", v) for i, v in enumerate(values)], "i int, topic string, value string")
    kinds = {r.i: r.kind for r in parse_envelopes(rows).collect()}
    assert kinds == {0: "change", 1: "change", 2: "reject", 3: "reject", 4: "reject", 5: "reject"}


def test_lifecycle_follows_the_last_action_and_the_latest_folder(spark, tmp_path):
    actions = spark.createDataFrame([(1, "create", "a"), (2, "drop", "a"), (3, "create", "c"), (4, "create", "b"),
                                     *((i, "create", "b") for i in range(5, 20_010))],
                                    "step long, action string, sink_table string")
    for run in ("first", "second"):
        done = apply_lifecycle(spark, actions, f"{tmp_path}/it's {run}", "lifecycle_test", f"{tmp_path}/catalog")
    assert done == [(2, "drop", "a"), (3, "create", "c"), (20_009, "create", "b")]
    assert {t.name for t in spark.catalog.listTables("lifecycle_test")} == {"b", "c"}
    described = spark.sql("DESCRIBE EXTENDED lifecycle_test.b").where("col_name = 'Location'").first()["data_type"]
    assert described.endswith("second/sink_table=b")
    spark.sql("DROP DATABASE lifecycle_test CASCADE")


def test_typed_cart_view_converts_or_nulls(spark, feed):
    feed.change("c", "cart_info", 2, after={"id": 9, "user_id": "104", "sku_id": 3, "cart_price": "ECw8",
                                            "sku_num": 2, "is_checked": None, "is_ordered": 0,
                                            "create_time": 1793667614774, "operate_time": None,
                                            "order_time": None, "sku_name": " 星澜　旗舰版 "})
    feed.change("u", "cart_info", 3, after={"id": 9, "user_id": "u-104", "cart_price": "not base64!"})
    base = feed.write()
    rows = {r["koffset"]: r for r in cdc.cart_changes_typed(spark, base).collect()}
    first, second = rows[1], rows[2]
    assert (first["id"], first["user_id"], first["sku_id"], first["sku_num"], first["is_ordered"]) == (9, 104, 3, 2, 0)
    assert first["cart_price"] == Decimal("10599.00") and first["is_checked"] is None
    assert first["sku_name"] == " 星澜　旗舰版 " and first["operate_time"] is None
    assert first["create_time"].year == 2026
    assert second["user_id"] is None and second["cart_price"] is None


def test_only_one_json_object_is_a_change(spark, feed):
    # deliberately odd messages, made up for the test
    change = '{"op":"c","after":{"id":1},"source":{"table":"a","file":"f.1","pos":1,"row":0}}'
    values = [change, change + " ", change + " " + change, change + "," + change, change + "]", change + " x}", f"[{change}]",
              '{"op":"c","after":"text"}', '{"op":"c"', "{'op':'c'}", "7", ""]
    offsets = [feed.message(value) for value in values]
    kinds = {r["koffset"]: r["kind"] for r in cdc.cdc_classify(spark, feed_with_rules(feed)).collect()}
    assert [kinds[o] for o in offsets] == ["change"] * 2 + ["reject"] * 5 + ["change"] + ["reject"] * 4


def feed_with_rules(feed):
    feed.rule("a", "dim_a")
    return feed.write()


def test_start_up_rules_may_be_spelled_in_camel_case(spark, feed):
    base = feed_with_rules(feed)
    rules = spark.createDataFrame([("a", "dim_a", "id,", None, "id")],
                                  "sourceTable string, sinkTable string, sinkColumns string, sinkFamily string, sinkRowKey string")
    rules.write.mode("overwrite").parquet(f"{base}/dim_rules.parquet")
    assert rows_of(config.config_bootstrap(spark, base), "source_table", "columns", "sink_family") == [("a", ["id"], "info")]


def test_snapshot_rows_see_only_start_up_rules(spark, feed):
    feed.rule("a", "dim_start")
    feed.rule_change("r", 4, after=rule_image("a", "dim_later"))
    feed.rule_change("r", 4, after=rule_image("b", "dim_b"))
    offsets = [feed.change(op, table, pos, after={"id": 1}) for op, table, pos in
               (("r", "a", 9), ("r", "b", 9), ("c", "a", 10), ("c", "b", 10))]
    got = {r["koffset"]: r["sink_table"] for r in routing.route_live(spark, feed.write()).collect()}
    assert [got[o] for o in offsets] == ["dim_start", None, "dim_later", "dim_b"]


def test_offsets_go_on_between_publishes(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"), "t")
    rows = spark.createDataFrame([("k", str(i)) for i in range(8)], "key string, value string")
    for unit in ("1", "2", "2"):
        topic.publish(rows, unit)
    assert topic.read().dropDuplicates(["kpartition", "koffset"]).count() == 16


def test_partition_values_and_empty_tables_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("x", "001")], "v string, p string")
    for name, table, want in (("full", rows, [("x", "001")]), ("empty", rows.limit(0), [])):
        write_table(table, str(tmp_path / name), partition_by=["p"])
        assert rows_of(read_table_at(spark, str(tmp_path / name), rows.schema), "v", "p") == want
