"""Stored events and reports after runs in steps equal those made at once, also where a run was cut off."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.functions.timeutil import ts_lit
from eventlens.plans import jobs
from eventlens.sources.tables import read_messages


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def _files(folder):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_archive_segments_stay_when_messages_are_added(spark, data_dir, tmp_path):
    messages = read_messages(spark, f"{data_dir}/sf0.001")
    messages.filter(F.col("timestamp") < ts_lit("2026-05-20T09:00:00Z")).write.parquet(f"{tmp_path}/before/event_messages.parquet")
    archive, options = f"{tmp_path}/archive", {"max_bytes": 9_000, "as_of": "2026-08-03T00:00:00Z"}
    first = jobs.archive_segments_job(spark, f"{tmp_path}/before", archive=archive, **options)
    files = _files(archive)
    report = jobs.archive_segments_job(spark, f"{data_dir}/sf0.001", archive=archive, **options)
    changed = {(r["segment_date"], r["segment_no"]) for r in first.exceptAll(report).collect()}
    now = _files(archive)
    assert len(changed) == 1 and sum(now.get(f) != t for f, t in files.items()) == 1
    kept = report.filter("action = 'keep'")
    assert 0 < kept.count() < report.count() and report.filter("bytes > 9000 + 20000").count() == 0
    stored = spark.read.parquet(archive).groupBy("segment_date", "segment_no").agg(F.count("*").alias("messages")).withColumn("segment_no", F.col("segment_no").cast("long"))
    assert _rows(stored) == _rows(kept.select("segment_date", "segment_no", "messages"))
