"""Shared fixtures: one local Spark session, the landed test tables, and small built feeds."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

from changeflow.session import DEFAULT_CONF
from changeflow.sources.tables import SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["cdc_records", "dim_rules", "rule_events", "log_lines", "log_listings", "topic_messages"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


class FeedBuilder:
    """Writes small landed tables (made up for the tests) into a fresh folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="changeflow-feed-")
        self.records: list[tuple] = []
        self.rules: list[tuple] = []
        self.rule_lines: list[tuple] = []
        self.offset = 0

    def message(self, value, topic="srv.store.base_trademark", key=None, partition=0, ktime_s=None):
        self.offset += 1
        import datetime
        kt = datetime.datetime(2026, 11, 2, tzinfo=datetime.timezone.utc) + datetime.timedelta(
            seconds=ktime_s if ktime_s is not None else self.offset)
        self.records.append((topic, partition, self.offset, kt, key, value))
        return self.offset

    def change(self, op, table, pos, before=None, after=None, file_no=1, row=0, ts_ms=1000,
               db="store", key=None, source_ts_ms=1793577600000, **kw):
        env = {"before": before, "after": after,
               "source": {"ts_ms": source_ts_ms, "snapshot": "true" if op == "r" else "false",
                          "db": db, "table": table, "file": f"mysql-bin.{file_no:06d}", "pos": pos,
                          "row": row},
               "op": op, "ts_ms": ts_ms, "transaction": None}
        k = key if key is not None else (json.dumps({"id": (after or before or {}).get("id")})
                                         if (after or before or {}).get("id") is not None else None)
        return self.message(json.dumps(env, ensure_ascii=False), topic=kw.get("topic", f"srv.{db}.{table}"),
                            key=k, partition=kw.get("partition", 0), ktime_s=kw.get("ktime_s"))

    def rule(self, source_table, sink_table, sink_columns="", family="info", row_key="id", extend=None):
        self.rules.append((source_table, sink_table, sink_columns, family, row_key, extend))

    def rule_line(self, value):
        self.rule_lines.append((len(self.rule_lines) + 1, value))

    def rule_change(self, op, pos, before=None, after=None, file_no=1, row=0, ts_ms=1000):
        env = {"before": before, "after": after,
               "source": {"ts_ms": 1793577600000, "db": "store_conf", "table": "table_process_dim",
                          "file": f"mysql-bin.{file_no:06d}", "pos": pos, "row": row},
               "op": op, "ts_ms": ts_ms, "transaction": None}
        self.rule_line(json.dumps(env))

    def write(self) -> str:
        data = {"cdc_records": self.records, "dim_rules": self.rules, "rule_events": self.rule_lines}
        for name, rows in data.items():
            self.spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{self.dir}/{name}.parquet")
        return self.dir


@pytest.fixture
def feed(spark):
    return FeedBuilder(spark)


def rule_image(source_table, sink_table, sink_columns="id", family="info", row_key="id"):
    return {"source_table": source_table, "sink_table": sink_table, "sink_columns": sink_columns,
            "sink_family": family, "sink_row_key": row_key, "sink_extend": None}


def rows_of(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    try:
        return sorted(rows)
    except TypeError:
        return sorted(rows, key=lambda t: tuple((v is not None, str(v)) for v in t))


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
