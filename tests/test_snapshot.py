"""A table snapshot wrapped as change messages parses back to the same rows (exact round trip)."""

from __future__ import annotations

import json
import os

from changeflow.plans import cdc
from tests.conftest import DATA_ROOT


def test_snapshot_round_trip(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    parts = {r["p_partkey"]: r.asDict() for r in spark.read.parquet(f"{base}/part.parquet").collect()}
    got = cdc.snapshot_envelopes_of_parts(spark, base).collect()
    assert len(got) == len(parts)
    for r in got:
        key = json.loads(r["key"])["p_partkey"]
        want = parts[key]
        assert (r["op"], r["db"], r["tbl"], r["file_no"], r["pos"]) == ("r", "store", "part", 1, 4)
        assert set(r["after"]) == set(want)
        for col, value in want.items():
            text = r["after"][col]
            if value is None:
                assert text is None
            elif isinstance(value, float):
                assert float(text) == value
            else:
                assert text == str(value)
