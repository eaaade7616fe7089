"""Physical plan checks: broadcast routing, pruned scans, and no Python evaluation."""

from __future__ import annotations

import pytest

from changeflow.plans import audit, cdc, routing
from changeflow.sources.tables import read_table
from changeflow.streaming.audit import batch_audit
from changeflow.streaming.dimensions import batch_cells


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_static_routing_is_a_broadcast_join(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(routing.route_static(spark, sf001))


def test_live_routing_is_a_broadcast_join_with_a_range_condition(spark, sf001):
    text = plan_text(routing.route_live(spark, sf001))
    assert "BroadcastHashJoin" in text and "CartesianProduct" not in text and "NestedLoop" not in text


@pytest.mark.parametrize("query", [ audit.audit_upsert,
                                   cdc.cdc_parse, cdc.source_mirror, routing.route_live, cdc.cdc_out_of_order])
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def _window_specs(text: str) -> list[tuple[str, str]]:
    """(partition, order) specs of the Window operators in a physical plan text."""
    import re

    return re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", text)


def _only_chunked(specs, key: str) -> bool:
    """Windows keyed by ``key`` either partition by the chunk too, or run over chunk summaries."""
    keyed = [(p, o) for p, o in specs if key in p]
    return bool(keyed) and all("_chunk" in p or o.strip().startswith("_chunk") for p, o in keyed)


def test_out_of_order_windows_are_chunked(spark, sf001):
    specs = _window_specs(plan_text(cdc.cdc_out_of_order(spark, sf001)))
    assert _only_chunked(specs, "kpartition")


def test_topic_scan_pushes_the_topic_filter_to_parquet(spark, sf001):
    from changeflow.plans import topics

    scans = [line for line in plan_text(topics.topic_scan(spark, sf001)).splitlines() if "FileScan parquet" in line]
    assert scans and all("EqualTo(topic,dws_cart_add_uu_window)" in line for line in scans)


def test_messages_are_dealt_out_by_text_before_they_are_parsed(spark, sf001):
    """Whatever the number of files: one task would parse, and sort, all that a large file holds."""
    rows = read_table(spark, sf001, "cdc_records", spread=False)
    rules = read_table(spark, sf001, "dim_rules")
    batch = rows.repartition(2 * spark.sparkContext.defaultParallelism, "koffset")
    for df in (cdc.cdc_trim(spark, sf001), batch_audit(batch), batch_cells(batch, rules)):
        text = plan_text(df)
        assert "hashpartitioning(value" in text and "RoundRobin" not in text


@pytest.mark.parametrize("query", [audit.audit_flatten, cdc.cdc_trim, cdc.decimal_decode])
def test_copies_go_without_a_shuffle_of_parsed_images(spark, sf001, query):
    above, _, below = plan_text(query(spark, sf001)).partition("Generate ")
    assert "Exchange" not in above and below.count("Exchange ") == 1
