"""Cart-add unique users per window, computed from cart creations in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.common import CHANGES_CTE_SQL, changes

WINDOW = "10 seconds"
# Relative standard deviation of the HyperLogLog++ sketch behind the daily estimate.
DAILY_RSD = 0.01


def cart_adds(spark: SparkSession, base_dir: str, distinct: bool = False) -> DataFrame:
    """Cart creations (op c on cart_info) with the user id text and the source time."""
    ch = changes(spark, base_dir, ops=("c",), columns=["tbl", "after", "source_ts", "seq", "db", "key"],
                 distinct=distinct)
    return ch.where(F.col("tbl") == "cart_info").select(
        "db", "tbl", "key", "seq", "source_ts",
        F.try_element_at(F.col("after"), F.lit("user_id")).alias("user_id"))


def window_counts(adds: DataFrame) -> DataFrame:
    """Distinct users per 10-second tumbling window, shaped like the OLAP window table."""
    w = adds.where(F.col("user_id").isNotNull()).select(
        F.window("source_ts", WINDOW).alias("w"), "user_id")
    per = w.groupBy("w").agg(F.countDistinct("user_id").alias("cart_add_uu_ct"))
    return per.select(F.col("w")["start"].alias("stt"), F.col("w")["end"].alias("edt"),
                      F.to_date(F.col("w")["start"]).alias("cur_date"),
                      F.col("cart_add_uu_ct").cast("bigint"))


def cart_add_uu_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique users adding to cart per 10-second window; copies cannot change a distinct count."""
    return window_counts(cart_adds(spark, base_dir))


def cart_add_uu_daily_approx(spark: SparkSession, base_dir: str, rsd: float = DAILY_RSD) -> DataFrame:
    """Approximate daily unique users (HyperLogLog++, relative standard deviation ``rsd``)
    with the exact number of distinct adds."""
    days = cart_adds(spark, base_dir).withColumn("cur_date", F.to_date("source_ts"))
    per = days.groupBy("cur_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uu_estimate"),
        F.countDistinct(F.struct("db", "tbl", "key", "seq")).alias("n_adds"),
        F.count("user_id").alias("_users"))
    return per.where(F.col("_users") > 0).select("cur_date", "uu_estimate", "n_adds")


# DuckDB reference SQL for the queries above.
CART_ADD_USERS_PER_WINDOW_SQL = CHANGES_CTE_SQL + """
, adds AS (
    SELECT make_timestamp(source_ms * 1000) AS ts, after_j ->> '$.user_id' AS user_id FROM chg
    WHERE op = 'c' AND tbl = 'cart_info'
)
SELECT time_bucket(INTERVAL 10 SECOND, ts) AS stt, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS edt,
       CAST(time_bucket(INTERVAL 10 SECOND, ts) AS DATE) AS cur_date, count(DISTINCT user_id) AS cart_add_uu_ct
FROM adds WHERE user_id IS NOT NULL GROUP BY ALL
"""
