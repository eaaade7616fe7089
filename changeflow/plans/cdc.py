"""Change-feed queries: parsing, classification, capture filters, start modes and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.decimals import decode_decimal
from changeflow.operators.envelope import (
    KIND_CHANGE, KIND_SCHEMA, MESSAGE_KEY, capture_filter, change_identity, image_of_change,
)
from changeflow.operators.ordering import global_row_number
from changeflow.operators.percentiles import nearest_rank
from changeflow.operators.scans import running_max_before
from changeflow.operators.envelope import KIND_REJECT
from changeflow.plans.common import CHANGES_CTE_SQL, changes, parsed_records
from changeflow.session import checkpoint_root, fresh_dir, stable_dir
from changeflow.sinks.tables import read_table_at, write_table
from changeflow.sources.start import fixed_start_position

PARSE_COLUMNS = ["topic", "kpartition", "koffset", "op", "db", "tbl", "file_no", "pos", "row",
                 "snapshot", "source_ts", "capture_ts", "before", "after"]


def cdc_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed change messages as typed envelope columns with images as maps."""
    return changes(spark, base_dir, columns=PARSE_COLUMNS).select(*PARSE_COLUMNS)


def cdc_classify(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct message with its kind: change, tombstone, schema_change, heartbeat or reject.

    The classified messages are written once, partitioned by kind, under
    ``out_dir``: ``kind=reject`` is the quarantine table (with the raw value)
    and ``kind=schema_change`` the schema-change table (with the DDL).
    """
    out = out_dir or fresh_dir(spark, "cdc-classify")
    p = parsed_records(spark, base_dir, images=())
    classified = p.select(
        *MESSAGE_KEY, "kind", "ktime", "key",
        F.when(F.col("kind") == KIND_REJECT, F.col("value")).alias("value"),
        F.when(F.col("kind") == KIND_SCHEMA, F.col("history_record")).alias("history_record"),
        F.when(F.col("kind") == KIND_SCHEMA, F.get_json_object("history_record", "$.ddl")).alias("ddl"),
        *[F.when(F.col("kind") == KIND_SCHEMA, F.col(c)).alias(c) for c in ("db", "tbl", "file_no", "pos")],
    ).dropDuplicates(MESSAGE_KEY)
    write_table(classified, f"{out}/classified", partition_by=["kind"])
    return read_table_at(spark, f"{out}/classified", classified.schema).select(*MESSAGE_KEY, "kind")


DEFAULT_DATABASES = ["store"]
DEFAULT_TABLES = [r"store\.(cart|order)_.*"]


def cdc_capture_filter(spark: SparkSession, base_dir: str, databases: list[str] | None = None,
                       tables: list[str] | None = None) -> DataFrame:
    """Changes of databases and tables matching the capture lists (anchored regexes)."""
    dbs = DEFAULT_DATABASES if databases is None else databases
    tbls = DEFAULT_TABLES if tables is None else tables
    ch = changes(spark, base_dir, columns=["db", "tbl", "op"])
    return capture_filter(ch, dbs, tbls).select(*MESSAGE_KEY, "db", "tbl", "op")


def cdc_snapshot_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial start mode: snapshot rows, then every change after the snapshot position.

    ``seq`` is 0 for snapshot rows and 1, 2, ... for later changes in position
    order (ties by offset), numbered without a single-partition window.
    """
    checkpoint_root(spark)
    # three branches read the changes: parse them once
    ch = changes(spark, base_dir, columns=["op", "seq"]).checkpoint(eager=True)
    binlog = F.struct(F.col("seq")["file_no"], F.col("seq")["pos"], F.col("seq")["row"])
    snap_end = ch.where(F.col("op") == "r").agg(F.max(binlog).alias("m")).first()["m"]
    snapshot = ch.where(F.col("op") == "r").select(*MESSAGE_KEY, "op", F.lit(0).cast("bigint").alias("seq"))
    tail = ch.where(F.col("op") != "r")
    if snap_end is not None:
        end = F.struct(F.lit(snap_end[0]).cast("bigint"), F.lit(snap_end[1]).cast("bigint"),
                       F.lit(snap_end[2]).cast("int"))
        tail = tail.where(binlog > end)
    tail = tail.select(*MESSAGE_KEY, "op", F.col("seq").alias("_pos"))
    numbered = global_row_number(tail, ["_pos", "koffset", "topic", "kpartition"], "seq")
    return snapshot.unionByName(numbered.select(*MESSAGE_KEY, "op", "seq"))


def cdc_tail_only(spark: SparkSession, base_dir: str, start: tuple[int, int] = (12801, 0),
                  state_dir: str | None = None) -> DataFrame:
    """Latest start mode: changes after a start position fixed on the first run.

    The start position is stored under ``state_dir`` (by default a folder of the
    checkpoint root named after the source and ``start``) on the first run and read back on
    every later run, so a restart never moves it.
    """
    state = state_dir or stable_dir(spark, f"cdc-tail-only-{start[0]}-{start[1]}", base_dir)
    file_no, pos = fixed_start_position(spark, state, start)
    ch = changes(spark, base_dir, ops=("c", "u", "d"), columns=["op", "file_no", "pos"])
    after = F.struct("file_no", "pos") > F.struct(F.lit(file_no).cast("bigint"), F.lit(pos).cast("bigint"))
    return ch.where(after).select(*MESSAGE_KEY, "op", "file_no", "pos")


def cdc_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change trimmed to its op and one image: before for deletes, after otherwise."""
    ch = changes(spark, base_dir, columns=["op", "before", "after"])
    return ch.select(*MESSAGE_KEY, "op", image_of_change().alias("image"))


def _distinct_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per source change (landing copies and re-captures merged), with copy counts."""
    ch = changes(spark, base_dir, distinct=False, columns=[
        "ktime", "key", "db", "tbl", "op", "file_no", "pos", "row", "seq", "source_ts"])
    ident = change_identity()
    return ch.groupBy(*ident).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("topic", "kpartition", "koffset", "key", "seq", "source_ts"),
                 F.struct("ktime", "koffset")).alias("_m"))


def cdc_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per source change, represented by its earliest-arriving message."""
    d = _distinct_changes(spark, base_dir)
    return d.select(F.col("_m")["topic"].alias("topic"), F.col("_m")["kpartition"].alias("kpartition"),
                    F.col("_m")["koffset"].alias("koffset"), "op", F.col("copies").cast("bigint"))


def cdc_hot_keys(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The source rows that change most often (top-k report of distinct changes per key)."""
    d = _distinct_changes(spark, base_dir)
    counts = d.groupBy(F.col("tbl"), F.col("_k").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.desc("n"), "tbl", "key").limit(top)
    w = Window.orderBy(F.desc("n"), "tbl", "key")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "tbl", "key", "n")


# Offsets are unique per topic partition, so a chunk of this many offset values
# holds at most this many messages, whatever the partition's size.
OFFSET_CHUNK = 1 << 20


def cdc_out_of_order(spark: SparkSession, base_dir: str, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Changes delivered after a higher-positioned change of the same topic partition.

    In offset order, the running maximum of earlier positions flags late
    messages; ``behind_ms`` is how far the source time of the earlier,
    higher-positioned messages runs ahead (0 if not).  The running maximum of
    earlier source times stands in for the maximum over just the
    higher-positioned ones, which is the same when source time follows binlog
    order.  The running maxima are computed as a chunked prefix scan over offset
    ranges, so no task holds a whole broker partition.
    """
    ch = changes(spark, base_dir, ops=("c", "u", "d"), columns=["seq", "source_ts_ms"])
    chunk = F.floor(F.col("koffset") / F.lit(chunk_width))
    flagged = running_max_before(ch, ["topic", "kpartition"], "koffset", chunk, ["seq", "source_ts_ms"])
    late = flagged.where(F.col("_before_seq") > F.col("seq"))
    behind = F.greatest(F.col("_before_source_ts_ms") - F.col("source_ts_ms"), F.lit(0)).cast("bigint")
    return late.select(*MESSAGE_KEY, behind.alias("behind_ms"))


def cdc_capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit-to-capture lag per source table and hour: count, nearest-rank p50/p99, max.

    Percentiles are exact and computed from counts per distinct lag, so a busy
    table-hour is never held in one task's memory.
    """
    ch = changes(spark, base_dir, ops=("c", "u", "d"),
                 columns=["tbl", "source_ts", "source_ts_ms", "capture_ts_ms"])
    lagged = ch.select("tbl", F.date_trunc("hour", "source_ts").alias("hour"),
                       (F.col("capture_ts_ms") - F.col("source_ts_ms")).alias("lag_ms"))
    stats = nearest_rank(lagged, ["tbl", "hour"], "lag_ms", {"p50_ms": 50, "p99_ms": 99})
    return stats.select("tbl", "hour", F.col("n").cast("bigint"), F.col("p50_ms").cast("bigint"),
                        F.col("p99_ms").cast("bigint"), F.col("max_lag_ms").cast("bigint").alias("max_ms"))


def cdc_schema_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema-change records with the DDL they carry."""
    p = parsed_records(spark, base_dir, images=()).where(F.col("kind") == KIND_SCHEMA).select(
        *MESSAGE_KEY, "db", "tbl", "file_no", "pos", "source_ts",
        F.get_json_object("history_record", "$.ddl").alias("ddl"))
    return p.dropDuplicates(MESSAGE_KEY)


def cdc_tap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per topic, kind, table and op, copies included, with first and last broker time."""
    p = parsed_records(spark, base_dir, images=())
    tbl = F.when(F.col("kind").isin(KIND_CHANGE, KIND_SCHEMA), F.col("tbl"))
    op = F.when(F.col("kind") == KIND_CHANGE, F.col("op"))
    return tap_counts(p.select("topic", "kind", tbl.alias("tbl"), op.alias("op"), "ktime"))


def tap_counts(classified: DataFrame) -> DataFrame:
    """Messages per topic, kind, table and op with first and last broker time (batch or stream)."""
    return classified.groupBy("topic", "kind", "tbl", "op").agg(
        F.count(F.lit(1)).alias("n"), F.min("ktime").alias("first_ktime"),
        F.max("ktime").alias("last_ktime"))


def image_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns each source table's images carry, to see schema drift."""
    ch = changes(spark, base_dir, columns=["tbl", "before", "after", "seq"])
    images = ch.select("tbl", "seq", F.explode(F.array("before", "after")).alias("img"))
    cells = images.where(F.col("img").isNotNull()).select(
        "tbl", "seq", F.explode("img").alias("col", "v"))
    return cells.groupBy("tbl", "col").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count(F.when(F.col("v").isNull(), F.lit(1))).alias("n_null"),
        F.min("seq").alias("_first")).select(
        "tbl", "col", "n_images", "n_null", F.col("_first")["file_no"].alias("first_file"),
        F.col("_first")["pos"].alias("first_pos"))


MONEY_COLUMNS = ["price", "cart_price", "order_price", "total_amount", "activity_reduce_amount",
                 "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_total_amount",
                 "split_activity_amount", "split_coupon_amount", "weight", "condition_amount",
                 "benefit_amount", "benefit_discount"]


def decimal_decode(spark: SparkSession, base_dir: str, scale: int = 2,
                   columns: list[str] | None = None) -> DataFrame:
    """Decode base64 decimal columns of change images into exact decimals."""
    cols = MONEY_COLUMNS if columns is None else columns
    ch = changes(spark, base_dir, columns=["op", "before", "after"])
    img = ch.select(*MESSAGE_KEY, F.map_filter(image_of_change(),
                                               lambda k, v: k.isin(*cols) & v.isNotNull()).alias("m"))
    cells = img.select(*MESSAGE_KEY, F.explode("m").alias("col", "encoded"))
    return cells.select(*MESSAGE_KEY, "col", "encoded",
                        decode_decimal(F.col("encoded"), scale).cast(f"decimal(38,{scale})").alias("amount"))


def source_time_local(spark: SparkSession, base_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Each change's source time as wall-clock time of the source server's zone."""
    ch = changes(spark, base_dir, columns=["source_ts"])
    local = F.from_utc_timestamp(F.col("source_ts"), zone).cast("timestamp_ntz")
    return ch.select(*MESSAGE_KEY, "source_ts", local.alias("local_ts"),
                     F.to_date(local).alias("local_date"), F.hour(local).cast("int").alias("local_hour"))


def cart_changes_typed(spark: SparkSession, base_dir: str, scale: int = 2) -> DataFrame:
    """Typed cart changes: wire strings, base64 decimals and epoch times converted."""
    ch = changes(spark, base_dir, columns=["op", "before", "after"], where=F.col("tbl") == "cart_info")
    img = image_of_change()

    def g(name):
        return F.try_element_at(img, F.lit(name))

    user = g("user_id")
    return ch.select(
        *MESSAGE_KEY, "op",
        g("id").try_cast("bigint").alias("id"),
        F.when(user.rlike(r"^[0-9]+$"), user.try_cast("bigint")).alias("user_id"),
        g("sku_id").try_cast("bigint").alias("sku_id"),
        decode_decimal(g("cart_price"), scale).alias("cart_price"),
        g("sku_num").try_cast("int").alias("sku_num"),
        g("is_checked").try_cast("int").alias("is_checked"),
        g("is_ordered").try_cast("int").alias("is_ordered"),
        F.timestamp_millis(g("create_time").try_cast("bigint")).alias("create_time"),
        F.timestamp_millis(g("operate_time").try_cast("bigint")).alias("operate_time"),
        F.timestamp_millis(g("order_time").try_cast("bigint")).alias("order_time"),
        g("sku_name").alias("sku_name"))


def source_mirror(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current row per source table and key, deletes applied.

    The feed is merged as one batch into the mirror store (one folder per source
    table); the store keeps delete markers with their position, so a later
    batch holding an older change of a deleted row cannot revive it.
    """
    from changeflow.operators.mirror import latest_per_key, mirror_store

    store = mirror_store(spark, out_dir or fresh_dir(spark, "source-mirror"))
    ch = changes(spark, base_dir, columns=["tbl", "key", "op", "after", "seq", "file_no", "pos"],
                 distinct=False)
    store.write_batch(latest_per_key(ch), 0)
    return store.read().where(F.col("last_op") != "d").select(
        "tbl", "key", "image", "last_op", "file_no", "pos")


# DuckDB reference SQL for the queries above.

CLASSIFIED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, kpartition, koffset, value FROM cdc_records)
SELECT topic, kpartition, koffset,
  CASE WHEN value IS NULL THEN 'tombstone'
       WHEN NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT' THEN 'reject'
       WHEN value::JSON ->> '$.op' IN ('r', 'c', 'u', 'd') THEN 'change'
       WHEN (value::JSON ->> '$.op') IS NULL AND (value::JSON ->> '$.historyRecord') IS NOT NULL
            THEN 'schema_change'
       WHEN starts_with(topic, '__debezium-heartbeat') THEN 'heartbeat'
       ELSE 'reject' END AS kind
FROM m
"""

CAPTURED_CART_ORDER_CHANGES_SQL = CHANGES_CTE_SQL + r"""
SELECT topic, kpartition, koffset, db, tbl, op FROM chg
WHERE regexp_full_match(db, 'store') AND regexp_full_match(db || '.' || tbl, 'store\.(cart|order)_.*')
"""

CHANGES_AFTER_START_SQL = CHANGES_CTE_SQL + """
SELECT topic, kpartition, koffset, op, file_no, pos FROM chg
WHERE op IN ('c', 'u', 'd') AND (file_no > 12801 OR (file_no = 12801 AND pos > 0))
"""

DISTINCT_SOURCE_CHANGES_SQL = CHANGES_CTE_SQL.replace(
    "SELECT DISTINCT topic, kpartition, koffset, ktime, key, value FROM cdc_records",
    "SELECT topic, kpartition, koffset, ktime, key, value FROM cdc_records") + """
, ident AS (
    SELECT *, CASE WHEN op = 'r' THEN NULL ELSE file_no END AS f,
              CASE WHEN op = 'r' THEN NULL ELSE pos END AS p,
              CASE WHEN op = 'r' THEN NULL ELSE rw END AS q
    FROM chg
), grouped AS (
    SELECT db, tbl, key, op, f, p, q, count(*) AS copies,
           arg_min(struct_pack(topic := topic, kpartition := kpartition, koffset := koffset),
                   struct_pack(t := ktime, o := koffset)) AS m
    FROM ident GROUP BY ALL
)
SELECT m.topic AS topic, m.kpartition AS kpartition, m.koffset AS koffset, op, copies FROM grouped
"""

HOT_KEYS_SQL = DISTINCT_SOURCE_CHANGES_SQL.split("SELECT m.topic AS topic")[0] + """
, counts AS (SELECT tbl, key, count(*) AS n FROM grouped GROUP BY tbl, key)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tbl, key) AS INTEGER) AS rank, tbl, key, n
FROM counts ORDER BY n DESC, tbl, key LIMIT 20
"""

CAPTURE_LAG_SQL = CHANGES_CTE_SQL + """
SELECT tbl, date_trunc('hour', make_timestamp(source_ms * 1000)) AS hour, count(*) AS n,
       CAST(quantile_disc(capture_ms - source_ms, 0.5) AS BIGINT) AS p50_ms,
       CAST(quantile_disc(capture_ms - source_ms, 0.99) AS BIGINT) AS p99_ms,
       max(capture_ms - source_ms) AS max_ms
FROM chg WHERE op IN ('c', 'u', 'd') GROUP BY ALL
"""

IMAGE_COLUMN_STATS_SQL = CHANGES_CTE_SQL + """
, imgs AS (
    SELECT tbl, rnk, file_no, pos, rw, before_j AS img FROM chg WHERE before_j IS NOT NULL
    UNION ALL
    SELECT tbl, rnk, file_no, pos, rw, after_j AS img FROM chg WHERE after_j IS NOT NULL
), cols AS (
    SELECT tbl, k AS col, json_type(img -> ('$."' || k || '"')) = 'NULL' AS is_null, rnk, file_no, pos, rw
    FROM imgs, UNNEST(json_keys(img)) AS t(k)
)
SELECT tbl, col, count(*) AS n_images, count(*) FILTER (WHERE is_null) AS n_null,
       arg_min(file_no, (rnk, file_no, pos, rw)) AS first_file,
       arg_min(pos, (rnk, file_no, pos, rw)) AS first_pos
FROM cols GROUP BY tbl, col
"""

SOURCE_MIRROR_SQL = CHANGES_CTE_SQL.replace(
    "SELECT DISTINCT topic, kpartition, koffset, ktime, key, value FROM cdc_records",
    "SELECT topic, kpartition, koffset, ktime, key, value FROM cdc_records") + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tbl, key ORDER BY rnk DESC, file_no DESC, pos DESC, rw DESC) AS rn
    FROM chg
)
SELECT tbl, key,
       map_from_entries(list_transform(json_keys(after_j),
           lambda k: struct_pack(k := k, v := after_j ->> ('$."' || k || '"')))) AS image,
       op AS last_op, file_no, pos
FROM ranked WHERE rn = 1 AND op <> 'd'
"""


def cdc_lost_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that do not continue from their source row's previous change, which proves that messages were lost."""
    from changeflow.operators.continuity import broken_continuity

    ch = changes(spark, base_dir, columns=["tbl", "key", "op", "seq", "before", "after"], distinct=False,
                 where=F.col("key").isNotNull())
    return broken_continuity(ch)


LOST_CHANGES_SQL = CHANGES_CTE_SQL + """
, one AS (
    SELECT tbl, key, rnk, file_no, pos, rw, any_value(op) AS op, any_value(before_j) AS b, any_value(after_j) AS a
    FROM chg WHERE key IS NOT NULL GROUP BY ALL
), seen AS (
    SELECT *, lag(op) OVER w AS last_op, lag(a) OVER w AS last_a FROM one
    WINDOW w AS (PARTITION BY tbl, key ORDER BY rnk, file_no, pos, rw)
), judged AS (
    SELECT tbl, key, file_no, pos, rw AS row, op,
      CASE WHEN op IN ('u', 'd') AND (last_op IS NULL OR last_op = 'd') THEN 'unseen'
           WHEN op = 'c' AND last_op IN ('r', 'c', 'u') THEN 'exists'
           WHEN op IN ('u', 'd') AND len(list_filter(json_keys(b), lambda k: list_contains(json_keys(last_a), k)
                AND (b ->> ('$."' || k || '"')) IS DISTINCT FROM (last_a ->> ('$."' || k || '"')))) > 0 THEN 'differs' END AS reason
    FROM seen
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def snapshot_envelopes_of_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``part`` table wrapped as snapshot change messages and parsed back as envelopes:
    one row per part with its image, the start of an initial-mode feed for that table."""
    from changeflow.operators.envelope import parse_envelopes
    from changeflow.sources.snapshot import snapshot_envelopes

    parts = spark.read.parquet(f"{base_dir.rstrip('/')}/part.parquet")
    msgs = snapshot_envelopes(parts, "retail01", "store", "part", ["p_partkey"])
    return parse_envelopes(msgs).select("key", "op", "db", "tbl", "file_no", "pos", "after")
