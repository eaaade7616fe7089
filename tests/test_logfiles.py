"""Log files read from a real folder: line numbering, offsets, rotated and growing modes.

The log lines below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from changeflow.sources.logfiles import changed_files
from changeflow.streaming.logs import read_lines, run_log_file_pickup


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_rotated_pickup_reads_each_file_once(spark):
    folder = tempfile.mkdtemp(prefix="applog-")
    root = tempfile.mkdtemp(prefix="pickup-")
    write(f"{folder}/a.log", '{"ev":"start"}\n\n{"ev":"pay","note":"é"}\n')
    run_log_file_pickup(spark, folder, f"{root}/lines", f"{root}/ck")
    write(f"{folder}/b.log", "x\n")
    with open(f"{folder}/a.log", "a", encoding="utf-8") as fh:
        fh.write("appended later\n")
    run_log_file_pickup(spark, folder, f"{root}/lines", f"{root}/ck")
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"])
                 for r in read_lines(spark, f"{root}/lines").collect())
    assert got == [("a.log", 1, '{"ev":"start"}'), ("a.log", 2, ""), ("a.log", 3, '{"ev":"pay","note":"é"}'),
                   ("b.log", 1, "x")]


def test_growing_files_are_reread_whole_when_changed(spark):
    folder = tempfile.mkdtemp(prefix="applog-")
    write(f"{folder}/a.log", "one\ntwo\n")
    write(f"{folder}/b.log", "b1\n")
    empty = spark.createDataFrame([], "file_path STRING, stored_mtime TIMESTAMP")
    first = changed_files(spark, folder, empty)
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["byte_offset"], r["line"])
                 for r in first.collect())
    assert got == [("a.log", 1, 0, "one"), ("a.log", 2, 4, "two"), ("b.log", 1, 0, "b1")]
    stored = first.groupBy("file_path").agg(F.max("mtime").alias("stored_mtime")).collect()
    stored_df = spark.createDataFrame(stored, "file_path STRING, stored_mtime TIMESTAMP")
    time.sleep(1.1)
    with open(f"{folder}/a.log", "a", encoding="utf-8") as fh:
        fh.write("three\n")
    again = changed_files(spark, folder, stored_df)
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in again.collect())
    assert got == [("a.log", 1, "one"), ("a.log", 2, "two"), ("a.log", 3, "three")]
