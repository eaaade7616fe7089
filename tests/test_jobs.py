"""Whole jobs: side outputs exist, reruns change nothing, manifests survive restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from changeflow.plans import config, jobs, logs
from changeflow.sinks.topics import FileTopic
from tests.conftest import DATA_ROOT, rows_of


def test_sync_job_side_outputs_and_rerun(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    out = tempfile.mkdtemp(prefix="sync-")
    first = rows_of(jobs.run_dim_sync(spark, base, out), "sink_table", "row_key", "qualifier", "value")
    tables = {name: spark.read.parquet(f"{out}/{name}").count()
              for name in ("quarantine", "schema_changes", "unrouted", "row_key_rejects")}
    assert tables["quarantine"] > 0 and tables["schema_changes"] == 1 and tables["unrouted"] > 0
    assert tables["row_key_rejects"] > 0
    dims = {d for d in os.listdir(f"{out}/dimensions") if d.startswith("sink_table=")}
    assert {f"sink_table={t}" for t, *_ in first} == dims
    again = rows_of(jobs.run_dim_sync(spark, base, out), "sink_table", "row_key", "qualifier", "value")
    assert again == first
    assert spark.read.parquet(f"{out}/quarantine").count() == tables["quarantine"]


def test_lifecycle_applies_idempotently(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    out = tempfile.mkdtemp(prefix="lifecycle-")
    actions = config.config_lifecycle(spark, base, out, database="lifecycle_test").orderBy("step").collect()
    config.config_lifecycle(spark, base, out, database="lifecycle_test")
    final = {}
    for r in actions:
        final[r["sink_table"]] = r["action"]
    tables = {t.name for t in spark.catalog.listTables("lifecycle_test")}
    assert tables == {t for t, a in final.items() if a == "create"}


def test_log_shipping_rerun_sends_nothing(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    root = tempfile.mkdtemp(prefix="ship-")
    jobs.ship_logs(spark, base, f"{root}/topic", f"{root}/manifest")
    sent = FileTopic(spark, f"{root}/topic", "applog").read().count()
    assert sent == logs.log_ship_messages(spark, base).count()
    jobs.ship_logs(spark, base, f"{root}/topic", f"{root}/manifest")
    assert FileTopic(spark, f"{root}/topic", "applog").read().count() == sent


def test_incremental_manifest_survives_restart(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    root = tempfile.mkdtemp(prefix="manifest-")
    first = logs.log_incremental(spark, base, root)
    assert first.count() == logs.growing_file_reads(
        spark.read.parquet(f"{base}/log_listings.parquet")).count()
    again = logs.log_incremental(spark, base, root)
    assert again.count() == 0
    assert first.where(F.col("first")).count() == first.select("file_path").distinct().count()
