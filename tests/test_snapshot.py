import datetime as dt

from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType, TimestampType

from eventlens.operators import snapshot
from helpers import metric_row, revisions_df

AS_OF = dt.datetime(2026, 6, 24, 12, 10)
SNAPSHOT_SCHEMA = StructType([
    StructField("api_node", StringType()), StructField("ts", TimestampType()),
    StructField("event_type_counts", MapType(StringType(), LongType())),
    StructField("purchase_total_usd", DoubleType()), StructField("error_rate", DoubleType()),
])


def test_snapshot_example(spark):
    w = dt.datetime(2026, 6, 24, 12, 5)
    rows = [
        metric_row("pageview", "unknown", w, 500, w),
        metric_row("purchase", "us-east", w, 80, w, purchase_total_usd=12345.67),
        metric_row("system_error", "auth-svc", w, 20, w),
    ]
    stats = snapshot.current_stats(revisions_df(spark, rows, with_doc=False), AS_OF)
    snap = snapshot.live_snapshot(stats, AS_OF).collect()
    assert len(snap) == 1
    s = snap[0]
    assert s["event_type_counts"] == {"pageview": 500, "purchase": 80, "system_error": 20}
    assert s["purchase_total_usd"] == 12345.67 and s["error_rate"] == 3.33 and s["ts"] == AS_OF


def test_snapshot_without_rows_is_empty_and_zero(spark):
    old = dt.datetime(2026, 6, 24, 11, 0)
    stats = snapshot.current_stats(revisions_df(spark, [metric_row("pageview", "unknown", old, 5, old)], with_doc=False), AS_OF)
    s = snapshot.live_snapshot(stats, AS_OF).collect()
    assert len(s) == 1 and s[0]["event_type_counts"] == {} and s[0]["purchase_total_usd"] == 0.0 and s[0]["error_rate"] == 0.0


def test_revenue_covers_five_latest_rows_ties_by_region(spark):
    w1, w2 = dt.datetime(2026, 6, 24, 12, 0), dt.datetime(2026, 6, 24, 12, 5)
    regions = ["ap-south", "eu-west", "us-east", "us-west"]
    rows = [metric_row("purchase", r, w, 1, w, purchase_total_usd=float(i + 1) * (10 if w == w2 else 1))
            for w in (w1, w2) for i, r in enumerate(regions)]
    stats = snapshot.current_stats(revisions_df(spark, rows, with_doc=False), AS_OF)
    s = snapshot.live_snapshot(stats, AS_OF).first()
    # Four rows of 12:05 (10+20+30+40) and ap-south of 12:00 (1).
    assert s["purchase_total_usd"] == 101.0 and s["event_type_counts"] == {"purchase": 8}


def test_half_up_rounding(spark):
    w = dt.datetime(2026, 6, 24, 12, 5)
    rows = [metric_row("purchase", "us-east", w, 1, w, purchase_total_usd=2.675),
            metric_row("system_error", "auth-svc", w, 1, w), metric_row("pageview", "unknown", w, 7, w)]
    s = snapshot.live_snapshot(snapshot.current_stats(revisions_df(spark, rows, with_doc=False), AS_OF), AS_OF).first()
    assert s["purchase_total_usd"] == 2.68 and s["error_rate"] == 11.11


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_live_point_and_bands(spark):
    t = dt.datetime(2026, 5, 1, 12, 0, 0)
    snaps = _snapshots(spark, [
        ("n1", t, {"pageview": 3, "purchase": 2}, 10.0, 4.99),
        ("n1", t, {}, 0.0, 5.0),
        ("n1", t, {"system_error": 1, "other": 4}, 0.0, 10.0),
        ("n1", t, {"pageview": 1}, 0.0, 25.0),
    ])
    points = snapshot.live_point(snaps).collect()
    assert [(p["pageview"], p["purchase"], p["system_error"], p["total"]) for p in points] == [(3, 2, 0, 5), (0, 0, 0, 0), (0, 0, 1, 5), (1, 0, 0, 1)]
    bands = [(r["gauge"], r["band"]) for r in snapshot.error_rate_band(snaps).collect()]
    assert bands == [(4.99, "ok"), (5.0, "warning"), (10.0, "critical"), (20.0, "critical")]


def test_history_keeps_last_n_oldest_first(spark):
    t = dt.datetime(2026, 5, 1, 12, 0, 0)
    rows = [("n1", t + dt.timedelta(seconds=i), {"pageview": i}, 0.0, 0.0) for i in range(70)]
    rows.append(("n2", t, {"pageview": 1}, 0.0, 0.0))
    hist = snapshot.live_history(snapshot.live_point(_snapshots(spark, rows)), n=60).collect()
    n1 = sorted((r["seq"], r["pageview"]) for r in hist if r["api_node"] == "n1")
    assert n1[0] == (1, 10) and n1[-1] == (60, 69) and len(n1) == 60
    assert [r["seq"] for r in hist if r["api_node"] == "n2"] == [1]


def test_push_gaps_across_bucket_edges(spark):
    t = dt.datetime(2026, 5, 1, 12, 59, 58)
    times = [t, t + dt.timedelta(seconds=1), t, t + dt.timedelta(seconds=4), t + dt.timedelta(seconds=5), t + dt.timedelta(hours=3)]
    snaps = _snapshots(spark, [("n1", x, {}, 0.0, 0.0) for x in times])
    gaps = sorted((g["gap_start"], g["gap_s"]) for g in snapshot.live_push_gaps(snaps).collect())
    assert gaps == [(t + dt.timedelta(seconds=1), 3.0), (t + dt.timedelta(seconds=5), 3 * 3600.0 - 5.0)]


def test_snapshot_series_ticks(spark):
    w = dt.datetime(2026, 6, 24, 12, 0)
    rows = [metric_row("pageview", "unknown", w, 4, w), metric_row("system_error", "auth-svc", w + dt.timedelta(minutes=5), 1, w)]
    out = {r["ts"]: r for r in snapshot.snapshot_series(revisions_df(spark, rows, with_doc=False)).collect()}
    assert sorted(out) == [w + dt.timedelta(minutes=m) for m in (5, 10, 15)]
    mid = out[w + dt.timedelta(minutes=10)]
    assert (mid["pageview"], mid["system_error"], mid["total"], mid["error_rate"]) == (4, 1, 5, 20.0)
