"""Log file pick-up by folder listings, and app log parsing.

A folder listing says, at one scan time, which files exist with their
modification time and size.  In growing-file mode a file is (re)read at a scan
when it has no stored time or its modification time is strictly later than the
stored one, and the stored time becomes the time that scan saw.  Because the
stored time only ever advances to a larger value, it equals the running maximum
of the times seen at earlier scans, so the decision is a window over each
file's listings: no state has to be replayed scan by scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.parsing import with_json_variant

SECONDS_BELOW = 100_000_000_000


def growing_file_reads(listings: DataFrame) -> DataFrame:
    """Listings at which a file is read: ``scan_id, scan_time, file_path, mtime, size_bytes, first``."""
    w = (Window.partitionBy("file_path").orderBy("scan_time", "scan_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = (listings.dropDuplicates(["file_path", "scan_id"])
            .withColumn("_stored", F.max("mtime").over(w))
            .withColumn("_earlier", F.count(F.lit(1)).over(w)))
    read = seen.where((F.col("_earlier") == 0) | (F.col("mtime") > F.col("_stored")))
    return read.select("scan_id", "scan_time", "file_path", "mtime", "size_bytes",
                       (F.col("_earlier") == 0).alias("first"))


def growing_file_reads_from(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Growing-file reads of later scans, starting from stored per-file times.

    ``stored`` has ``file_path, stored_mtime`` from earlier runs (a manifest); a
    file is read when its time is later than both the stored time and every time
    seen at earlier scans of ``listings``.
    """
    w = (Window.partitionBy("file_path").orderBy("scan_time", "scan_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = (listings.dropDuplicates(["file_path", "scan_id"]).join(stored, "file_path", "left")
            .withColumn("_prev", F.max("mtime").over(w))
            .withColumn("_earlier", F.count(F.lit(1)).over(w)))
    known = F.greatest(F.col("stored_mtime"), F.col("_prev"))
    first = F.col("stored_mtime").isNull() & (F.col("_earlier") == 0)
    read = seen.where(first | (F.col("mtime") > known))
    return read.select("scan_id", "scan_time", "file_path", "mtime", "size_bytes", first.alias("first"))


def first_listings(listings: DataFrame) -> DataFrame:
    """The earliest listing of each file (ties by lowest scan id)."""
    return listings.groupBy("file_path").agg(
        F.min_by(F.struct("scan_id", "size_bytes"), F.struct("scan_time", "scan_id")).alias("_f")
    ).select("file_path", F.col("_f")["scan_id"].alias("scan_id"),
             F.col("_f")["size_bytes"].alias("size_bytes"))


def lines_present(reads: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of each read file that existed at the reading scan (byte offset below the size)."""
    r = reads.select("scan_id", "file_path", F.col("size_bytes").alias("_size"))
    joined = lines.join(r, "file_path")
    return joined.where(F.col("byte_offset") < F.col("_size")).drop("_size")


def variant_type(v: Column, path: str) -> Column:
    """SQL type name of the JSON value at ``path`` of a Variant (e.g. STRING, BIGINT); NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Typed app events of log lines plus an ``ok`` flag; unreadable lines have ok = false.

    A line is readable when it is a JSON object whose ``ev`` is a JSON string and
    whose ``ts`` is a JSON integer; ``ts`` below 1e11 is in seconds, otherwise in
    milliseconds.  Lines are parsed to Variant once, which keeps the JSON type of
    each field so that ``"5"`` and ``5`` are told apart.
    """
    p = with_json_variant(lines, F.col("line"), "_v")
    pv = F.col("_v")
    ok = F.coalesce((variant_type(pv, "$.ev") == "STRING") & (variant_type(pv, "$.ts") == "BIGINT"),
                    F.lit(False))
    ts = F.try_variant_get(pv, "$.ts", "bigint")
    ms = F.when(ts < SECONDS_BELOW, ts * 1000).otherwise(ts)
    n_items = F.coalesce(F.array_size(F.try_variant_get(pv, "$.items", "array<variant>")), F.lit(0))
    return p.select(
        "file_path", "line_no", "line", "written_at", ok.alias("ok"),
        F.timestamp_millis(ms).alias("event_ts"),
        F.try_variant_get(pv, "$.dev.id", "string").alias("device_id"),
        F.try_variant_get(pv, "$.dev.ver", "string").alias("app_ver"),
        F.try_variant_get(pv, "$.uid", "string").alias("uid"),
        F.try_variant_get(pv, "$.ev", "string").alias("ev"),
        F.try_variant_get(pv, "$.page.id", "string").alias("page_id"),
        n_items.cast("int").alias("n_items"),
        (F.unix_millis(F.col("written_at")) - ms).alias("delay_ms"))
