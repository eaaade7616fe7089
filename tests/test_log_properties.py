"""Growing-file pick-up equals a scan-by-scan replay of stored times, for random listings."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.operators.logs import growing_file_reads
from changeflow.sources.tables import LOG_LISTINGS

T0 = datetime.datetime(2026, 11, 2, tzinfo=datetime.timezone.utc)

listing = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5)), min_size=1, max_size=12)


def replay(scans):
    stored, reads = {}, set()
    for scan_id, entries in enumerate(scans, 1):
        for path, mtime in entries.items():
            if path not in stored or mtime > stored[path]:
                reads.add((scan_id, path, path not in stored))
                stored[path] = mtime
    return sorted(reads)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(listing, min_size=1, max_size=6))
def test_growing_reads_equal_replay(spark, raw_scans):
    scans = [dict(entries) for entries in raw_scans]
    rows = [(scan_id, T0 + datetime.timedelta(hours=2 * scan_id), f"/logs/{path}",
             T0 + datetime.timedelta(minutes=mtime), 100 * mtime)
            for scan_id, entries in enumerate(scans, 1) for path, mtime in entries.items()]
    df = spark.createDataFrame(rows, LOG_LISTINGS)
    got = sorted((r["scan_id"], r["file_path"][len("/logs/"):], r["first"])
                 for r in growing_file_reads(df).collect())
    assert got == replay(scans)
