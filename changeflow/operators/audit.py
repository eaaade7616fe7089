"""Audit log: flatten each row change to a seven-string record and upsert it by change id.

The flat record is ``id, op, database, tableName, before, after, ts``:

* ``id``: the record key's values in key order joined by commas (``null`` when
  the message has no key), an underscore, and the envelope capture time in ms;
* ``op``: READ, CREATE, UPDATE or DELETE;
* ``database`` and ``tableName``: second and third part of a three-part topic;
* ``before``/``after``: images rendered as ``{name=value, ...}`` sorted by name;
* ``ts``: the capture time in ms as text.

The upsert keeps, per id, the record of the highest binlog position (ties by the
higher offset).  Ids built this way collide when equal keys are captured in the
same millisecond; :func:`unique_id` adds database, table and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.images import key_values_text, render_image

AUDIT_COLUMNS = ["id", "op", "db_name", "log_before", "log_after", "t_name", "ts"]

# Operation names of the capture connector for r, c, u, d.
OP_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def op_name(op: Column) -> Column:
    """READ, CREATE, UPDATE or DELETE for the operations r, c, u, d."""
    expr = None
    for k, v in OP_NAMES.items():
        expr = (F.when(op == k, F.lit(v)) if expr is None else expr.when(op == k, F.lit(v)))
    return expr


def topic_part(topic: Column, index: int) -> Column:
    """Part ``index`` (0-based) of a dot-separated topic with exactly three parts, else NULL."""
    parts = F.split(topic, r"\.")
    return F.when(F.size(parts) == 3, F.get(parts, index))


def change_id(key: Column, capture_ts_ms: Column) -> Column:
    """Audit id: key values in key order, an underscore, and the capture time in ms."""
    return F.concat(key_values_text(key), F.lit("_"), capture_ts_ms.cast("string"))


def unique_id(base_id: Column, db: Column, tbl: Column, file_no: Column, pos: Column,
              row: Column) -> Column:
    """Collision-free id: ``<id>_<db>.<table>_<file_no>:<pos>:<row>``."""
    return F.concat_ws("", base_id, F.lit("_"), db, F.lit("."), tbl, F.lit("_"),
                       file_no.cast("string"), F.lit(":"), pos.cast("string"), F.lit(":"),
                       row.cast("string"))


def flatten(changes: DataFrame) -> DataFrame:
    """Flat change records (plus message id, position and db/table for later steps)."""
    return changes.select(
        change_id(F.col("key"), F.col("capture_ts_ms")).alias("id"),
        op_name(F.col("op")).alias("op"),
        topic_part(F.col("topic"), 1).alias("database"),
        topic_part(F.col("topic"), 2).alias("tableName"),
        render_image(F.col("before")).alias("before"),
        render_image(F.col("after")).alias("after"),
        F.col("capture_ts_ms").cast("string").alias("ts"),
        "topic", "kpartition", "koffset", "seq", "db", "tbl", "file_no", "pos", "row",
    )


def as_audit_record(flat: DataFrame) -> DataFrame:
    """Rename flat fields to the audit table's names, keeping the ordering columns."""
    return flat.select(
        "id", "op", F.col("database").alias("db_name"), F.col("before").alias("log_before"),
        F.col("after").alias("log_after"), F.col("tableName").alias("t_name"), "ts",
        "seq", "koffset", "kpartition", "topic")


def upsert_latest(records: DataFrame) -> DataFrame:
    """One record per id: the highest position wins, ties by the higher offset.

    Remaining ties (snapshot rows of two tables with equal key, capture time and
    offset) are broken by partition and topic so the result is deterministic.
    ``max_by`` runs with a partial aggregation before the shuffle on ``id``, and
    the ordering key travels with the record so later batches can be merged.
    """
    order = F.struct("seq", "koffset", "kpartition", "topic")
    latest = records.groupBy("id").agg(
        F.max_by(F.struct(*AUDIT_COLUMNS[1:], "seq", "koffset", "kpartition", "topic"), order).alias("_r"))
    return latest.select("id", *[F.col("_r")[c].alias(c) for c in AUDIT_COLUMNS[1:]],
                         *[F.col("_r")[c].alias(c) for c in ("seq", "koffset", "kpartition", "topic")])


def audit_date(ts: Column) -> Column:
    """UTC date of the capture time text (epoch milliseconds)."""
    return F.to_date(F.timestamp_millis(ts.try_cast("bigint")))


def conform(audit: DataFrame, target_schema) -> DataFrame:
    """Bind the seven audit values by position to a target schema, converting types.

    Raises ``ValueError`` when the target does not have exactly seven columns.
    """
    fields = list(target_schema.fields)
    if len(fields) != len(AUDIT_COLUMNS):
        raise ValueError(f"target has {len(fields)} columns; the audit record has {len(AUDIT_COLUMNS)}")
    return audit.select(*[F.col(src).try_cast(f.dataType).alias(f.name)
                          for src, f in zip(AUDIT_COLUMNS, fields)])
