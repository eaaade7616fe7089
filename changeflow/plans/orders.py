"""Fact table of order lines, each with its parents as they stood when the line was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.decimals import decode_decimal
from changeflow.operators.scans import as_of_join
from changeflow.plans.common import CHANGES_CTE_SQL, changes
from changeflow.session import fresh_dir
from changeflow.sinks.tables import read_table_at, write_table

#: Image columns that the fact table takes from each source table.
USED = {
    "order_detail": ["id", "order_id", "sku_id", "sku_num", "split_total_amount"],
    "order_info": ["id", "user_id", "province_id", "order_status"],
    "sku_info": ["id", "sku_name", "price", "tm_id"],
    "base_trademark": ["id", "tm_name"],
}


def _number(name: str) -> Column:
    return F.col("image")[name].try_cast("bigint")


def _used_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of the four tables with the image columns in use, written once and read by table.

    All op r rows stand at one position, whatever their row number.
    """
    wanted = F.lit(False)
    for table, names in USED.items():
        wanted = wanted | (F.col("tbl") == table)
    image = F.struct(*[F.try_element_at("after", F.lit(c)).alias(c) for c in dict.fromkeys(c for own in USED.values() for c in own)])
    at = F.when(F.col("seq")["rank"] == 0, F.col("seq").withField("row", F.lit(0))).otherwise(F.col("seq"))
    found = changes(spark, base_dir, columns=["tbl", "key", "op", "after", "seq", "source_ts"], distinct=False, where=wanted)
    path = fresh_dir(spark, "order-changes")
    (found.select("tbl", "key", "op", "source_ts", at.alias("at"), F.when(F.col("after").isNotNull(), image).alias("image"))
     .write.partitionBy("tbl").parquet(path))
    return spark.read.parquet(path).withColumn("chunk", F.struct("at.rank", "at.file_no"))


def _current_lines(lines: DataFrame) -> DataFrame:
    """Lines that exist now, with the position and time at which each was written.

    That is the line's last snapshot or creation, or its first change where the feed has neither.
    """
    written = F.struct("at", "source_ts", "chunk")
    made = F.when(F.col("op").isin("r", "c"), F.col("at"))
    latest = lines.groupBy("key").agg(
        F.max_by(F.struct("op", "image"), "at").alias("now"), F.max_by(written, made).alias("made"),
        F.min_by(written, "at").alias("first")).where("now.op != 'd'")
    made = F.coalesce("made", "first")
    return latest.select("key", F.col("now.image").alias("image"), made["at"].alias("at"), made["chunk"].alias("chunk"),
                         made["source_ts"].alias("ordered_at"))


def order_line_wide_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines with their order's current state and the SKU and brand of the time they were written.

    The table is written by UTC date of ``ordered_at``.  A missing parent leaves its columns NULL.
    """
    feed = _used_changes(spark, base_dir)
    seen = feed.where("op != 'd'")

    lines = _current_lines(feed.where("tbl = 'order_detail'")).select(
        "key", "at", "chunk", "ordered_at", _number("id").alias("id"), _number("order_id").alias("order_id"),
        _number("sku_id").alias("sku_id"), F.col("image.sku_num").try_cast("int").alias("sku_num"),
        decode_decimal(F.col("image.split_total_amount")).alias("line_amount"))
    skus = seen.where("tbl = 'sku_info'").select(
        _number("id").alias("sku_id"), "at", "chunk", F.struct("image.sku_name", "image.price", _number("tm_id").alias("tm_id")).alias("sku"))
    brands = seen.where("tbl = 'base_trademark'").select(
        _number("id").alias("tm_id"), "at", "chunk", F.struct("image.tm_name").alias("brand"))
    orders = seen.where("tbl = 'order_info'").groupBy(_number("id").alias("order_id")).agg(
        F.max_by(F.struct(_number("user_id").alias("user_id"), _number("province_id").alias("province_id"), "image.order_status"), "at").alias("order"))

    with_sku = as_of_join(lines, skus, "sku_id", "at", "sku").withColumn("tm_id", F.col("sku.tm_id"))
    with_brand = as_of_join(with_sku, brands, "tm_id", "at", "brand")
    wide = with_brand.join(orders, "order_id", "left").select(
        "key", "id", "order_id", "sku_id", "sku_num", "line_amount", "ordered_at", "order.user_id", "order.province_id",
        "order.order_status", "sku.sku_name", decode_decimal(F.col("sku.price")).alias("list_price"), F.col("brand.tm_name").alias("brand"))
    out = out_dir or fresh_dir(spark, "order-lines")
    write_table(wide.withColumn("dt", F.to_date("ordered_at")), out, ["dt"])
    return read_table_at(spark, out, wide.schema)


# DuckDB SQL: the same table from correlated look-ups of the latest parent at or before each line.
ORDER_LINES_WITH_PARENTS_SQL = CHANGES_CTE_SQL + """
, pos AS (
    SELECT tbl, key, op, source_ms, after_j AS a, koffset,
           {'k': rnk, 'f': file_no, 'p': pos, 'r': CASE WHEN rnk = 0 THEN 0 ELSE rw END} AS place FROM chg
), line AS (
    SELECT key, arg_max(op, place) AS last_op, arg_max(a, place) AS a,
           coalesce(max(place) FILTER (WHERE op IN ('r', 'c')), min(place)) AS place,
           coalesce(arg_max(source_ms, place) FILTER (WHERE op IN ('r', 'c')), arg_min(source_ms, place)) AS ms
    FROM pos WHERE tbl = 'order_detail' GROUP BY key
), parent AS (SELECT tbl, TRY_CAST(a ->> '$.id' AS BIGINT) AS id, a, place FROM pos WHERE op <> 'd'
), sku AS (
    SELECT l.key, arg_max(p.a, p.place) AS s FROM line l JOIN parent p
    ON p.tbl = 'sku_info' AND p.id = TRY_CAST(l.a ->> '$.sku_id' AS BIGINT) AND p.place <= l.place GROUP BY l.key
), brand AS (
    SELECT l.key, arg_max(p.a, p.place) AS b FROM line l JOIN sku USING (key) JOIN parent p
    ON p.tbl = 'base_trademark' AND p.id = TRY_CAST(s ->> '$.tm_id' AS BIGINT) AND p.place <= l.place GROUP BY l.key
), ord AS (SELECT id, arg_max(a, place) AS o FROM parent WHERE tbl = 'order_info' GROUP BY id)
SELECT key, TRY_CAST(a ->> '$.id' AS BIGINT) AS id, TRY_CAST(a ->> '$.order_id' AS BIGINT) AS order_id,
       TRY_CAST(a ->> '$.sku_id' AS BIGINT) AS sku_id, TRY_CAST(a ->> '$.sku_num' AS INTEGER) AS sku_num,
       make_timestamp(ms * 1000) AS ordered_at, TRY_CAST(o ->> '$.user_id' AS BIGINT) AS user_id,
       TRY_CAST(o ->> '$.province_id' AS BIGINT) AS province_id, o ->> '$.order_status' AS order_status,
       s ->> '$.sku_name' AS sku_name, b ->> '$.tm_name' AS brand
FROM line LEFT JOIN sku USING (key) LEFT JOIN brand USING (key) LEFT JOIN ord ON ord.id = TRY_CAST(a ->> '$.order_id' AS BIGINT)
WHERE last_op <> 'd'
"""
