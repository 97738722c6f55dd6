"""Empty results, late arrivals, odd JSON and huge amounts. All messages are invented for these tests."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from eventlens.functions.decode import event_time, is_json_object, parse_payload
from eventlens.functions.numeric import exact_sum, money_2dp
from eventlens.operators import snapshot
from eventlens.plans import jobs


def message(offset, value, hour):
    return (None, value.encode(), "app-events", 0, offset, dt.datetime(2026, 5, 3, hour), 0)


def test_jobs_return_no_rows_where_nothing_is_left(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert jobs.expire_rows_job(spark, folder, as_of="2030-01-01T00:00:00Z").count() == 0
    whole = jobs.compact_metrics_job(spark, folder).count()
    for cut in ("2020-01-01T00:00:00Z", "2026-04-28T18:37:00Z"):
        assert jobs.upsert_metrics_job(spark, folder, cut=cut).count() == whole


def test_only_one_whole_json_object_is_an_event(spark):
    good = ['{"a": 1}', ' {"a": {"b": [{"c": 1}]}, "a": 2} \n', '{"message": "}] x"}', "{}"]
    bad = ["{'a': 1}", '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}] {}', '{"a": 1}} {}', '{"region": NaN}', "[]", "", "1"]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean").withColumn("parsed", parse_payload(F.col("text")))
    assert rows.filter(F.coalesce(is_json_object(F.col("text"), F.col("parsed")), F.lit(False)) != F.col("good")).select("text").collect() == []


def test_event_times_are_iso_8601(spark):
    noon = ["2026-05-07T12:00:00Z", "2026-05-07T14:00:00+02", "2026-05-07T14:00:00.000+0200", "2026-05-07 07:00:00-05:00", "2026-05-07T12:00"]
    bad = ["2026-05-07T12:00:00 Europe/Paris", "2026-05-07T12:00:00 PST", "2026", "12:00:00", "2026-05-07T12:00:00Z\n"]
    got = spark.createDataFrame([(t,) for t in noon + bad], "t string").select(event_time(F.col("t")).cast("string").alias("at")).collect()
    assert [r["at"] for r in got] == ["2026-05-07 12:00:00"] * len(noon) + [None] * len(bad)


def test_sums_are_exact_and_take_huge_amounts(spark):
    df = spark.createDataFrame([("a", 0.7), ("a", 0.1), ("b", 0.8), ("c", 1e30), ("c", 1.0), ("d", None)], "k string, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert got == {"a": 0.8, "b": 0.8, "c": 1e30, "d": None}
    assert spark.range(1).select(money_2dp(F.lit(1e30))).first()[0] == 1e30


def test_current_stats_hold_every_event_type(spark):
    at = dt.datetime(2026, 5, 3, 12, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(f"type-{i}", "r", at, 1, 1e30 if i else None) for i in range(14)], "event_type string, region string, window_start timestamp, event_count long, purchase_total_usd double")
    for name in snapshot.LATEST_FIELDS:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(0.0 if "avg" in name else 0))
    stats = snapshot.current_stats(rows, at)
    assert stats.count() == 14
    assert len(snapshot.live_snapshot(stats, at).first()["event_type_counts"]) == 14
