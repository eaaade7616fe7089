"""Command line: run a query over a folder of landed tables and write its result.

    python -m changeflow list
    python -m changeflow run dim_sync_cells /data/landed /data/out/dim_cells [--master local[8]]

The result is written as Parquet (overwrite) to the output path.
"""

from __future__ import annotations

import argparse
import sys

from changeflow.plans import audit, cdc, config, jobs, logs, routing, topics, windows

QUERIES = {
    "cdc_parse": cdc.cdc_parse, "cdc_classify": cdc.cdc_classify,
    "cdc_capture_filter": cdc.cdc_capture_filter, "cdc_snapshot_tail": cdc.cdc_snapshot_tail,
    "cdc_tail_only": cdc.cdc_tail_only, "cdc_trim": cdc.cdc_trim, "cdc_dedupe": cdc.cdc_dedupe,
    "cdc_out_of_order": cdc.cdc_out_of_order, "cdc_capture_lag": cdc.cdc_capture_lag,
    "cdc_schema_changes": cdc.cdc_schema_changes, "cdc_tap": cdc.cdc_tap, "cdc_hot_keys": cdc.cdc_hot_keys,
    "image_columns": cdc.image_columns, "decimal_decode": cdc.decimal_decode,
    "source_time_local": cdc.source_time_local, "cart_changes_typed": cdc.cart_changes_typed,
    "source_mirror": cdc.source_mirror,
    "config_bootstrap": config.config_bootstrap, "config_current": config.config_current,
    "config_history": config.config_history, "config_lifecycle": config.config_lifecycle,
    "rule_feed_parse": config.rule_feed_parse,
    "route_static": routing.route_static, "route_unrouted": routing.route_unrouted,
    "route_live": routing.route_live, "row_key_rejects": routing.row_key_rejects,
    "rule_version_usage": routing.rule_version_usage,
    
    
    
    
    "dim_sync_job": jobs.dim_sync_job,
    "dim_compaction": jobs.dim_compaction,
    "audit_flatten": audit.audit_flatten, "audit_upsert": audit.audit_upsert,
    "audit_unique_ids": audit.audit_unique_ids, "audit_id_collisions": audit.audit_id_collisions,
    "audit_conform": audit.audit_conform, "audit_partition_counts": audit.audit_partition_counts,
    "audit_log_job": jobs.audit_log_job,
    "log_incremental": logs.log_incremental, "log_ship_job": jobs.log_ship_job,
    "log_rotated": logs.log_rotated, "log_parse": logs.log_parse, "log_dedupe": logs.log_dedupe,
    "topic_scan": topics.topic_scan, "jsonl_load": topics.jsonl_load,
    "window_table_upsert": topics.window_table_upsert, "topic_tap": jobs.topic_tap_stream,
    "topic_load_job": jobs.topic_load_job, "topic_roundtrip": jobs.topic_roundtrip,
    "cart_add_uu_window": windows.cart_add_uu_window,
    "cart_add_uu_daily_approx": windows.cart_add_uu_daily_approx,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result as Parquet")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("base_dir", help="folder holding <table>.parquet")
    run.add_argument("out", help="output path")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(QUERIES.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from changeflow.session import build_session

    spark = build_session(f"changeflow-{args.query}", master=args.master)
    QUERIES[args.query](spark, args.base_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
