"""Topic reads and the window-table JSON loader.

Topics are read with the broker's message columns ``(topic, kpartition,
koffset, ktime, key, value)``.  On a cluster the same columns come from
``spark.read.format("kafka")``; :func:`kafka_columns` maps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.parsing import with_json_variant
from changeflow.operators.logs import variant_type


def kafka_columns(df: DataFrame) -> DataFrame:
    """Broker source columns (binary key and value) as this library's message columns."""
    return df.select(F.col("topic"), F.col("partition").alias("kpartition"),
                     F.col("offset").alias("koffset"), F.col("timestamp").alias("ktime"),
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def start_condition(start) -> Column:
    """Messages at or after the start: ``"earliest"``, ``"latest"`` or ``{partition: offset}``.

    Partitions missing from the map start at latest, so they deliver nothing.
    """
    if start == "earliest":
        return F.lit(True)
    if start == "latest":
        return F.lit(False)
    cond = F.lit(False)
    for part, offset in dict(start).items():
        cond = cond | ((F.col("kpartition") == int(part)) & (F.col("koffset") >= int(offset)))
    return cond


WINDOW_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _integer_text(v: Column, path: str) -> Column:
    """A JSON integer, or a JSON string of decimal digits, as BIGINT; otherwise NULL."""
    t = variant_type(v, path)
    as_text = F.try_variant_get(v, path, "string")
    return (F.when(t == "BIGINT", F.try_variant_get(v, path, "bigint"))
            .when((t == "STRING") & as_text.rlike(r"^[0-9]+$"), as_text.try_cast("bigint")))


def parse_window_rows(messages: DataFrame) -> DataFrame:
    """Window-table rows from JSON messages, plus ``ok`` (value is a JSON object).

    ``stt``/``edt`` are ``yyyy-MM-dd HH:mm:ss`` UTC times, ``cur_date`` a date and
    ``cart_add_uu_ct`` a count; a field that is missing, null or does not convert
    is NULL and extra fields are ignored.
    """
    p = with_json_variant(messages, F.col("value"), "_v")
    pv = F.col("_v")

    def text(path):
        return F.try_variant_get(pv, path, "string")

    return p.select(
        "topic", "kpartition", "koffset", "ktime", "value", pv.isNotNull().alias("ok"),
        F.try_to_timestamp(text("$.stt"), F.lit(WINDOW_FORMAT)).alias("stt"),
        F.try_to_timestamp(text("$.edt"), F.lit(WINDOW_FORMAT)).alias("edt"),
        F.try_to_date(text("$.cur_date"), "yyyy-MM-dd").alias("cur_date"),
        _integer_text(pv, "$.cart_add_uu_ct").alias("cart_add_uu_ct"))
