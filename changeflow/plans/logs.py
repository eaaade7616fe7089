"""Log queries: incremental and rotated pick-up, whole-file shipping, parsing, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.logs import (
    first_listings, growing_file_reads, growing_file_reads_from, lines_present, parse_log_lines,
)
from changeflow.plans.common import utc
from changeflow.session import fresh_dir
from changeflow.sinks.manifest import FileManifest
from changeflow.sinks.tables import read_table_at, write_table
from changeflow.sources.tables import read_table


def log_incremental(spark: SparkSession, base_dir: str, manifest_dir: str | None = None) -> DataFrame:
    """Files each scan reads in growing-file mode, with what the scan saw.

    Stored per-file times live in a versioned manifest under ``manifest_dir``:
    only scans after the manifest's last scan are decided, starting from its
    stored times, and the manifest advances after the reads are recorded.
    """
    utc(spark)
    root = manifest_dir or fresh_dir(spark, "log-incremental")
    manifest = FileManifest(spark, f"{root}/manifest")
    state, last_scan = manifest.current()
    listings = read_table(spark, base_dir, "log_listings")
    pending = listings if last_scan is None else listings.where(
        F.struct(F.unix_micros("scan_time"), "scan_id") > F.struct(F.lit(last_scan[0]).cast("bigint"),
                                                                   F.lit(last_scan[1]).cast("bigint")))
    reads = growing_file_reads_from(pending, state).select("scan_id", "file_path", "mtime", "size_bytes", "first")
    path = f"{root}/reads/v{manifest.next_unit()}"
    write_table(reads, path)
    manifest.advance(pending)
    return read_table_at(spark, path, reads.schema)


def log_ship_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages sent by the log shipper: every line present in each file at each scan that reads it."""
    utc(spark)
    reads = growing_file_reads(read_table(spark, base_dir, "log_listings"))
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["file_path", "line_no"])
    sent = lines_present(reads, lines.select("file_path", "line_no", "byte_offset", "line"))
    return sent.select("scan_id", "file_path", "line_no", F.col("line").alias("value"))


def log_rotated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rotated-file mode: each file read once, at its first listing; later appends ignored."""
    utc(spark)
    first = first_listings(read_table(spark, base_dir, "log_listings"))
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["file_path", "line_no"])
    got = lines_present(first, lines.select("file_path", "line_no", "byte_offset", "line"))
    return got.select("scan_id", "file_path", "line_no", "line")


EVENT_COLUMNS = ["file_path", "line_no", "event_ts", "device_id", "app_ver", "uid", "ev", "page_id",
                 "n_items", "delay_ms"]


def log_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readable app log lines as typed events; unreadable lines go to a rejects table.

    Lines are parsed once and written partitioned by ``ok``: ``ok=true`` holds
    the events, ``ok=false`` the rejects with file, line number and raw text.
    """
    utc(spark)
    out = out_dir or fresh_dir(spark, "log-parse")
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["file_path", "line_no"])
    p = parse_log_lines(lines).withColumn("line", F.when(~F.col("ok"), F.col("line")))
    parsed = p.drop("written_at")
    write_table(parsed, f"{out}/parsed", partition_by=["ok"])
    return read_table_at(spark, f"{out}/parsed", parsed.schema).where("ok").select(*EVENT_COLUMNS)


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that do not parse as app events, with where they came from."""
    utc(spark)
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["file_path", "line_no"])
    return parse_log_lines(lines).where(~F.col("ok")).select("file_path", "line_no", "line")


def log_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct non-empty line text per file: its lowest line number and copies."""
    utc(spark)
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["file_path", "line_no"])
    return (lines.where(F.col("line") != "")
            .groupBy("file_path", "line").agg(F.min("line_no").alias("line_no"),
                                              F.count(F.lit(1)).alias("copies"))
            .select("file_path", "line_no", "copies"))


# DuckDB reference SQL for the queries above.
GROWING_FILE_READS_SQL = """
WITH l AS (SELECT DISTINCT * FROM log_listings), s AS (
    SELECT *, max(mtime) OVER w AS stored, count(*) OVER w AS earlier FROM l
    WINDOW w AS (PARTITION BY file_path ORDER BY scan_time, scan_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT scan_id, file_path, mtime, size_bytes, earlier = 0 AS first FROM s WHERE earlier = 0 OR mtime > stored
"""

FIRST_LISTING_LINES_SQL = """
WITH f AS (
    SELECT file_path, arg_min(scan_id, (scan_time, scan_id)) AS scan_id,
           arg_min(size_bytes, (scan_time, scan_id)) AS size_bytes
    FROM log_listings GROUP BY file_path
)
SELECT DISTINCT f.scan_id, l.file_path, l.line_no, l.line FROM log_lines l JOIN f USING (file_path)
WHERE l.byte_offset < f.size_bytes
"""

REPEATED_LINES_SQL = """
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM log_lines WHERE line <> '')
SELECT file_path, min(line_no) AS line_no, count(*) AS copies FROM l GROUP BY file_path, line
"""

FIRST_LISTING_LINES_ONCE_SQL = """
SELECT file_path, line_no, line FROM (""" + FIRST_LISTING_LINES_SQL + ")"
