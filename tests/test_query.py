import datetime as dt

import pytest

from eventlens.operators import query
from helpers import metric_row, revisions_df

W = dt.datetime(2026, 6, 24, 12, 0)


def _current(spark, rows):
    return revisions_df(spark, rows, with_doc=False)


@pytest.mark.parametrize("wrong", [{"metric": "severity_info"}, {"metric": "EVENT_COUNT"}, {"granularity": "60m"}, {"granularity": ""}])
def test_series_rejects_parameters_outside_the_registry(spark, wrong):
    with pytest.raises(ValueError):
        query.metrics_timeseries(_current(spark, []), **wrong)


@pytest.mark.parametrize("wrong", [{"dimension": "window_start"}, {"duration": "1d"}, {"limit": 101}, {"limit": True}, {"limit": 2.5}])
def test_ranking_rejects_parameters_outside_the_registry(spark, wrong):
    with pytest.raises(ValueError):
        query.metrics_top_n(_current(spark, []), as_of=W, **wrong)


def test_sum_series_fills_gaps_mean_series_does_not(spark):
    rows = [
        metric_row("pageview", "unknown", W, 1, W, avg_duration_ms=100.0),
        metric_row("pageview", "unknown", W + dt.timedelta(minutes=15), 3, W, avg_duration_ms=200.0),
    ]
    df = _current(spark, rows)
    sums = query.metrics_timeseries(df, "event_count", "5m").collect()
    assert [r["value"] for r in sums] == [1.0, 0.0, 0.0, 3.0]
    means = query.metrics_timeseries(df, "avg_duration_ms", "5m").collect()
    assert [r["value"] for r in means] == [100.0, 200.0]


def test_weighted_mean(spark):
    rows = [
        metric_row("pageview", "unknown", W, 1, W, avg_duration_ms=100.0),
        metric_row("pageview", "us-east", W, 3, W, avg_duration_ms=200.0),
    ]
    df = _current(spark, rows)
    assert query.metrics_timeseries(df, "avg_duration_ms", "1h").first()["value"] == 150.0
    assert query.metrics_timeseries_weighted(df, "avg_duration_ms", "1h").first()["value"] == 175.0


def test_range_tests_window_start_inclusive(spark):
    rows = [metric_row("pageview", "unknown", W + dt.timedelta(minutes=m), 1, W) for m in (0, 5, 10)]
    df = _current(spark, rows)
    out = query.metrics_timeseries(df, "event_count", "5m", W + dt.timedelta(minutes=1), W + dt.timedelta(minutes=10))
    assert [r["timestamp"] for r in out.collect()] == [W + dt.timedelta(minutes=5), W + dt.timedelta(minutes=10)]


def test_top_n_by_type_sums_score_zero_means_sort_last(spark):
    rows = [
        metric_row("purchase", "us-east", W, 2, W, purchase_total_usd=10.0, avg_amount_usd=5.0),
        metric_row("pageview", "unknown", W, 9, W),
        metric_row("system_error", "auth-svc", W, 1, W),
    ]
    df = _current(spark, rows)
    as_of = W + dt.timedelta(minutes=5)
    sums = query.metrics_top_n(df, "purchase_total_usd", "event_type", duration="1h", as_of=as_of).collect()
    assert [(r["rank"], r["key"], r["value"]) for r in sums] == [(1, "purchase", 10.0), (2, "pageview", 0.0), (3, "system_error", 0.0)]
    means = query.metrics_top_n(df, "avg_amount_usd", "event_type", duration="1h", as_of=as_of).collect()
    assert [(r["key"], r["value"]) for r in means] == [("purchase", 5.0), ("pageview", None), ("system_error", None)]


def test_lookup_returns_rows_as_stored(spark):
    rows = [metric_row("purchase", "us-east", W + dt.timedelta(minutes=m), m, W) for m in (10, 0, 5)]
    out = query.metrics_lookup(_current(spark, rows), "purchase", "us-east").collect()
    assert [r["event_count"] for r in out] == [0, 5, 10]
    assert query.metrics_lookup(_current(spark, rows), "purchase", "US-EAST").count() == 0
