"""Nearest-rank percentiles against a direct computation on small groups."""

from __future__ import annotations

import math

from changeflow.operators.percentiles import nearest_rank


def direct(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p / 100 * len(ordered)) - 1]


def test_nearest_rank_matches_direct(spark):
    groups = {"a": [1, 2, 3, 4], "b": [5], "c": [7, 7, 7, 1, 9, 9, 2, 2, 2, 2], "d": list(range(200, 0, -3))}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g STRING, v BIGINT")
    got = {r["g"]: (r["n"], r["p50"], r["p99"], r["max_v"])
           for r in nearest_rank(df, ["g"], "v", {"p50": 50, "p99": 99}).collect()}
    want = {g: (len(vs), direct(vs, 50), direct(vs, 99), max(vs)) for g, vs in groups.items()}
    assert got == want
