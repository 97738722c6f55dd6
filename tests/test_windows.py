import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators import ingest, windows
from helpers import event, messages


def _metrics(spark, values, widths=(5,)):
    return windows.window_metrics(ingest.decode_events(messages(spark, values)), widths)


def test_each_type_fills_only_its_own_measures(spark):
    # Made-up traffic of one window, in no order and partly without values.
    values = [
        event("system_error", ts="2026-03-09T07:32:40Z", service="search-svc", severity="warning"),
        event("pageview", ts="2026-03-09T07:34:59Z", duration_ms=81),
        event("purchase", ts="2026-03-09T07:30:00Z", region="ap-south", amount_usd=0.7),
        event("pageview", ts="2026-03-09T07:31:12Z", duration_ms=None),
        event("system_error", ts="2026-03-09T07:33:01Z", service="search-svc", severity="WARNING"),
        event("purchase", ts="2026-03-09T07:34:00Z", region="ap-south", amount_usd=0.1),
        event("pageview", ts="2026-03-09T07:30:30Z", duration_ms=420),
        event("purchase", ts="2026-03-09T07:33:00Z", region="ap-south", amount_usd=None),
    ]
    rows = {r["event_type"]: r for r in _metrics(spark, values).collect()}
    measures = ["region", "event_count", "avg_duration_ms", "purchase_total_usd", "severity_warning"]
    assert [rows["pageview"][m] for m in measures] == ["unknown", 3, 250.5, None, 0]
    assert [rows["purchase"][m] for m in measures] == ["ap-south", 3, None, 0.8, 0]
    assert [rows["system_error"][m] for m in measures] == ["search-svc", 2, None, None, 1]
    assert abs(rows["purchase"]["avg_amount_usd"] - 0.4) < 1e-12


def test_a_region_has_one_row_per_window(spark):
    values = [event("purchase", ts=f"2026-03-09T{h}Z", region=r) for h in ("07:31:00", "07:36:00") for r in ("ap-south", "ap-south", "us-west", None)]
    counts = {(r["window_start"].minute, r["region"]): r["event_count"] for r in _metrics(spark, values).collect()}
    assert counts == {(m, r): n for m in (30, 35) for r, n in (("ap-south", 2), ("us-west", 1), ("unknown", 1))}


def test_window_boundaries(spark):
    values = [event("pageview", ts="2026-06-24T12:04:59.999Z"), event("pageview", ts="2026-06-24T12:05:00.000Z")]
    five = _metrics(spark, values, (5,)).orderBy("window_start").collect()
    fifteen = _metrics(spark, values, (15,)).collect()
    assert [r["window_start"] for r in five] == [dt.datetime(2026, 6, 24, 12, 0), dt.datetime(2026, 6, 24, 12, 5)]
    assert five[0]["window_end"] == dt.datetime(2026, 6, 24, 12, 5)
    assert len(fifteen) == 1 and fifteen[0]["event_count"] == 2


def test_null_service_error_counts_under_unknown(spark):
    r = _metrics(spark, [event("system_error", service=None, severity="fatal")]).first()
    assert r["region"] == "unknown" and r["event_count"] == 1
    assert r["severity_info"] + r["severity_warning"] + r["severity_error"] + r["severity_critical"] == 0


def test_no_events_no_rows(spark):
    assert _metrics(spark, [b"{bad"]).count() == 0


def test_fifteen_equals_sum_of_fives_and_partitioning_does_not_matter(spark, data_dir):
    from eventlens.sources.tables import read_messages

    events = ingest.decode_events(read_messages(spark, f"{data_dir}/sf0.001"))
    both = windows.window_metrics(events, (5, 15))
    five = both.filter("width_minutes = 5").withColumn("q", F.timestamp_micros(F.unix_micros("window_start") - F.unix_micros("window_start") % 900_000_000))
    rolled = five.groupBy("event_type", "region", F.col("q").alias("window_start")).agg(F.sum("event_count").alias("n"))
    fifteen = both.filter("width_minutes = 15").select("event_type", "region", "window_start", F.col("event_count").alias("n"))
    assert rolled.exceptAll(fifteen).count() == 0 and fifteen.exceptAll(rolled).count() == 0
    def rounded(df):
        return df.select(*[F.round(c, 6).alias(c) if c.startswith(("avg_", "purchase_")) else F.col(c) for c in df.columns])

    shuffled = windows.window_metrics(events.repartition(3, "user_id"), (5, 15))
    assert rounded(shuffled).exceptAll(rounded(both)).count() == 0


def test_per_type_union_equals_fused(spark, data_dir):
    from eventlens.sources.tables import read_messages

    events = ingest.decode_events(read_messages(spark, f"{data_dir}/sf0.001"))
    fused = windows.window_metrics(events, (5,)).drop("width_minutes")
    stacked = windows.combined_metrics(events, 5)
    assert fused.exceptAll(stacked).count() == 0 and stacked.exceptAll(fused).count() == 0
    assert windows.pageview_metrics(events).filter("event_type <> 'pageview'").count() == 0
