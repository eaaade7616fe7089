"""Queries checked against plain-Python replays of the landed feeds."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import pytest

from changeflow.plans import cdc, config, jobs, routing, windows
from tests import replay


def test_rule_versions_match_replay(spark, sf001):
    got = sorted((r["source_table"], r["sink_table"], r["sink_columns"], r["sink_family"], r["from_file"],
                  r["from_pos"], r["to_file"], r["to_pos"]) for r in config.config_history(spark, sf001).collect())
    want = sorted((v["source_table"], v["sink_table"], v["sink_columns"], v["sink_family"], v["from_"][0],
                   v["from_"][1], v["to"][0] if v["to"] else None, v["to"][1] if v["to"] else None)
                  for v in replay.versions(sf001))
    assert got == want


def test_current_rules_match_replay(spark, sf001):
    got = sorted(tuple(r) for r in config.config_current(spark, sf001).collect())
    end = replay.rules_at(sf001, (9, 0, 0, 0))
    assert got == sorted(tuple(r[c] for c in replay.RULE_COLS) for r in end.values())


def test_live_routing_matches_replay(spark, sf0001):
    got = {(r["topic"], r["kpartition"], r["koffset"]): r["sink_table"]
           for r in routing.route_live(spark, sf0001).collect()}
    want = {}
    for ch in replay.changes(sf0001):
        rules = replay.rules_at(sf0001, ch["seq"]) if ch["op"] != "r" else replay.startup_rules(sf0001)
        rule = rules.get(ch["tbl"])
        want[(ch["topic"], ch["kpartition"], ch["koffset"])] = rule["sink_table"] if rule else None
    assert got == want


def _live_cells(base):
    """Whole sync job replay: live rules, latest cell by position, cells before a table's last drop hidden."""
    cells = {}
    for ch in sorted(replay.changes(base), key=lambda c: c["seq"]):
        if ch["op"] == "d":
            continue
        rules = replay.rules_at(base, ch["seq"]) if ch["op"] != "r" else replay.startup_rules(base)
        rule = rules.get(ch["tbl"])
        if not rule or not ch["after"] or ch["after"].get(rule["sink_row_key"]) is None:
            continue
        for q, v in ch["after"].items():
            cells[(rule["sink_table"], ch["after"][rule["sink_row_key"]], rule["sink_family"], q)] = \
                (v if v is not None else "null", ch["seq"])
    drops = defaultdict(lambda: None)
    for rc in replay.rule_changes(base):
        if rc["op"] in ("u", "d") and rc["before"]:
            t = rc["before"]["sink_table"]
            drops[t] = max(drops[t], rc["seq"]) if drops[t] else rc["seq"]
    return sorted(k + (v,) for k, (v, seq) in cells.items() if drops[k[0]] is None or seq > drops[k[0]])


def test_sync_job_matches_replay(spark, sf0001):
    got = sorted(tuple(r) for r in jobs.dim_sync_job(spark, sf0001).collect())
    assert got == _live_cells(sf0001)


def test_snapshot_tail_matches_replay(spark, sf0001):
    chs = replay.changes(sf0001)
    snap_end = max((c["seq"] for c in chs if c["op"] == "r"), default=None)
    tail = sorted((c for c in chs if c["op"] != "r" and (snap_end is None or c["seq"] > snap_end)),
                  key=lambda c: (c["seq"], c["koffset"], c["topic"], c["kpartition"]))
    want = {(c["topic"], c["kpartition"], c["koffset"]): 0 for c in chs if c["op"] == "r"}
    want.update({(c["topic"], c["kpartition"], c["koffset"]): i for i, c in enumerate(tail, 1)})
    got = {(r["topic"], r["kpartition"], r["koffset"]): r["seq"] for r in cdc.cdc_snapshot_tail(spark, sf0001).collect()}
    assert got == want


def test_out_of_order_matches_brute_force(spark, sf0001):
    by_part = defaultdict(list)
    for c in replay.changes(sf0001):
        if c["op"] != "r":
            by_part[(c["topic"], c["kpartition"])].append(c)
    want = {}
    for msgs in by_part.values():
        for m in msgs:
            ahead = [o for o in msgs if o["koffset"] < m["koffset"] and o["seq"] > m["seq"]]
            if ahead:
                want[(m["topic"], m["kpartition"], m["koffset"])] = max(
                    0, max(o["source_ms"] for o in ahead) - m["source_ms"])
    got = {(r["topic"], r["kpartition"], r["koffset"]): r["behind_ms"]
           for r in cdc.cdc_out_of_order(spark, sf0001).collect()}
    assert got == want


def test_parse_matches_replay(spark, sf0001):
    want = {(c["topic"], c["kpartition"], c["koffset"]): (c["op"], c["tbl"], c["file_no"], c["pos"], c["before"],
                                                         c["after"]) for c in replay.changes(sf0001)}
    got = {(r["topic"], r["kpartition"], r["koffset"]): (r["op"], r["tbl"], r["file_no"], r["pos"], r["before"],
                                                        r["after"]) for r in cdc.cdc_parse(spark, sf0001).collect()}
    assert got == want


def test_daily_estimate_within_bound(spark, sf001):
    exact = defaultdict(set)
    for c in replay.changes(sf001):
        if c["op"] == "c" and c["tbl"] == "cart_info" and c["after"] and c["after"].get("user_id") is not None:
            day = datetime.datetime.fromtimestamp(c["source_ms"] / 1000, datetime.timezone.utc).date()
            exact[day].add(c["after"]["user_id"])
    got = {r["cur_date"]: r["uu_estimate"] for r in windows.cart_add_uu_daily_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.05 * len(users)
