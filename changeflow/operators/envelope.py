"""Change envelopes: parse, classify, filter, trim and de-duplicate captured messages.

A landed change message is ``(topic, kpartition, koffset, ktime, key, value)``
where ``value`` is the JSON envelope written by the capture connector::

    {"before": {..}|null, "after": {..}|null, "source": {db, table, file, pos, row,
     ts_ms, snapshot, ..}, "op": "r|c|u|d", "ts_ms": N, "transaction": null}

Schema-change records carry ``historyRecord`` and no ``op``; heartbeats are
``{"ts_ms": N}``; a NULL value is a tombstone.  The value is parsed once with
``from_json`` against a declared schema.  Images become ``map<string,string>``
so that one stream can carry tables with different columns; each value is the
JSON value as text (strings unquoted, numbers as written, nested values as JSON
text) and JSON null becomes SQL NULL.  Scalar envelope fields are read as text
and converted with ``try_cast`` so an odd value never turns a valid object into
a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.images import TEXT_MAP
from changeflow.functions.parsing import fractions_quoted, fractions_restored, with_json_object, with_parsed
from changeflow.functions.position import file_number, position


SOURCE_FIELDS = T.StructType([
    T.StructField("ts_ms", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("row", T.StringType()),
])

ENVELOPE = T.StructType([
    T.StructField("before", TEXT_MAP),
    T.StructField("after", TEXT_MAP),
    T.StructField("source", SOURCE_FIELDS),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.StringType()),
    T.StructField("historyRecord", T.StringType()),
])

CHANGE_OPS = ("r", "c", "u", "d")
HEARTBEAT_PREFIX = "__debezium-heartbeat"

KIND_CHANGE = "change"
KIND_TOMBSTONE = "tombstone"
KIND_SCHEMA = "schema_change"
KIND_HEARTBEAT = "heartbeat"
KIND_REJECT = "reject"


def kind_of(value: Column, env: Column, topic: Column) -> Column:
    """Message kind, decided in this order: tombstone, reject (not a JSON object), change,
    schema change (no op, has historyRecord), heartbeat (heartbeat topic), reject."""
    is_object = env.isNotNull()
    return (F.when(value.isNull(), F.lit(KIND_TOMBSTONE))
            .when(~is_object, F.lit(KIND_REJECT))
            .when(env["op"].isin(*CHANGE_OPS), F.lit(KIND_CHANGE))
            .when(env["op"].isNull() & env["historyRecord"].isNotNull(), F.lit(KIND_SCHEMA))
            .when(topic.startswith(HEARTBEAT_PREFIX), F.lit(KIND_HEARTBEAT))
            .otherwise(F.lit(KIND_REJECT)))


IMAGES = ("before", "after")


def envelope_schema(images: tuple[str, ...] = IMAGES) -> T.StructType:
    """The envelope schema with only the wanted images (parsing an image is the main cost)."""
    return T.StructType([f for f in ENVELOPE.fields if f.name not in IMAGES or f.name in images])


def parse_envelopes(records: DataFrame, images: tuple[str, ...] = IMAGES) -> DataFrame:
    """Add typed envelope columns to landed messages.

    Adds ``kind, is_object, op, db, tbl, file_no, pos, row, snapshot,
    source_ts_ms, capture_ts_ms, source_ts, capture_ts, before, after,
    history_record, seq``.  ``seq`` is the sortable commit position (see
    :mod:`changeflow.functions.position`).  All columns come from one
    ``from_json`` call per row; images not listed in ``images`` are not parsed
    and are NULL.
    """
    # the text is searched for fractions once: only marks make it longer
    text = fractions_quoted(F.col("value")) if images else F.col("value")
    parsed = with_json_object(with_parsed(records, text, "_text"), F.col("_text"), envelope_schema(images), "_env")
    marked = F.octet_length("_text") > F.octet_length("value")
    e = F.col("_env")
    src = e["source"]
    out = parsed.select(
        *records.columns,
        kind_of(F.col("value"), e, F.col("topic")).alias("kind"),
        e.isNotNull().alias("is_object"),
        F.when(e["op"].isin(*CHANGE_OPS), e["op"]).alias("op"),
        src["db"].alias("db"),
        src["table"].alias("tbl"),
        file_number(src["file"]).alias("file_no"),
        src["pos"].try_cast("bigint").alias("pos"),
        src["row"].try_cast("int").alias("row"),
        src["snapshot"].alias("snapshot"),
        src["ts_ms"].try_cast("bigint").alias("source_ts_ms"),
        e["ts_ms"].try_cast("bigint").alias("capture_ts_ms"),
        *[(fractions_restored(e[i], marked) if i in images else F.lit(None).cast(TEXT_MAP)).alias(i)
          for i in IMAGES],
        e["historyRecord"].alias("history_record"),
    )
    return (out
            .withColumn("source_ts", F.timestamp_millis(F.col("source_ts_ms")))
            .withColumn("capture_ts", F.timestamp_millis(F.col("capture_ts_ms")))
            .withColumn("seq", position(F.col("op"), F.col("file_no"), F.col("pos"), F.col("row"))))


MESSAGE_KEY = ["topic", "kpartition", "koffset"]


def distinct_messages(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message id (topic, partition, offset): landing copies are exact copies.

    Project to the needed columns before calling this, so that the shuffle carries
    only what later steps read.
    """
    return df.dropDuplicates(key or MESSAGE_KEY)


def row_changes(parsed: DataFrame, ops: tuple[str, ...] = CHANGE_OPS) -> DataFrame:
    """Parsed messages that are row changes with one of the given operations.

    Tests the parsed object and its op directly (the same rule as ``kind ==
    'change'``) so that the scan does not need the topic column.
    """
    return parsed.where(F.col("is_object") & F.col("op").isin(*ops))


def image_of_change() -> Column:
    """The image that matters for a change: ``before`` for deletes, ``after`` otherwise."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def full_match_any(text: Column, patterns: list[str]) -> Column:
    """True when ``text`` fully matches one of the regular expressions; an empty list admits all."""
    if not patterns:
        return F.lit(True)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(text.rlike(f"^(?:{p})$"), F.lit(False))
    return cond


def is_captured(databases: list[str], tables: list[str]) -> Column:
    """True when a change's database and ``db.table`` fully match the capture lists (case-sensitive)."""
    qualified = F.concat_ws(".", F.col("db"), F.col("tbl"))
    return full_match_any(F.col("db"), databases) & full_match_any(qualified, tables)


def capture_filter(changes: DataFrame, databases: list[str], tables: list[str]) -> DataFrame:
    """Keep changes that the capture lists name (see :func:`is_captured`)."""
    return changes.where(is_captured(databases, tables))


def change_identity() -> list[Column]:
    """Columns that identify one source change across landing copies and re-captures.

    Snapshot rows (op r) all carry one position, so for them position is ignored.
    """
    is_read = F.col("op") == "r"
    return [F.col("db"), F.col("tbl"), F.col("key").alias("_k"), F.col("op"),
            F.when(~is_read, F.col("file_no")).alias("_f"),
            F.when(~is_read, F.col("pos")).alias("_p"),
            F.when(~is_read, F.col("row")).alias("_r")]
