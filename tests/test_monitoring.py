import datetime as dt

from eventlens.model import PROBE_SCHEMA
from eventlens.operators import monitoring

T = dt.datetime(2026, 5, 4, 17, 0)


def _probes(spark, latencies, run_id=1, table="metrics_5min"):
    rows = [(i, run_id, i % 16, table, T + dt.timedelta(milliseconds=i), 50, 0, v) for i, v in enumerate(latencies)]
    return spark.createDataFrame(rows, PROBE_SCHEMA)


def test_exact_percentile_rank(spark):
    out = monitoring.latency_percentiles(_probes(spark, [float(v) for v in range(100, 0, -1)])).first()
    assert (out["samples"], out["p50_ms"], out["p95_ms"], out["p99_ms"], out["passed"]) == (100, 51.0, 96.0, 100.0, False)


def test_percentiles_with_repeats_and_nulls(spark):
    vals = [5.0, 5.0, 5.0, 1.0, None, 9.0]
    out = monitoring.latency_percentiles(_probes(spark, vals)).first()
    # Sorted: 1, 5, 5, 5, 9 -> n=5; p50 rank 2 -> 5; p95 rank 4 -> 9; p99 rank 4 -> 9.
    assert (out["samples"], out["p50_ms"], out["p95_ms"], out["p99_ms"], out["passed"]) == (5, 5.0, 9.0, 9.0, True)


def test_approx_percentiles_within_rank_bound(spark):
    vals = [float((i * 7919) % 5000) / 10 for i in range(5000)]
    out = monitoring.latency_percentiles_approx(_probes(spark, vals)).first()
    ordered = sorted(vals)
    n = len(ordered)
    for p, col in ((50, "p50_ms"), (95, "p95_ms"), (99, "p99_ms")):
        exact_rank = min(n * p // 100, n - 1)
        ranks = [i for i, v in enumerate(ordered) if v == out[col]]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_write_throughput_and_failures(spark):
    rows = [(1, 7, 0, "metrics_5min", T, 50, 10, 1.0), (2, 7, 1, "user_sessions", T + dt.timedelta(seconds=4), 50, 0, None)]
    probes = spark.createDataFrame(rows, PROBE_SCHEMA)
    tp = monitoring.write_throughput(probes).first()
    assert (tp["rows"], tp["span_s"], tp["rows_per_s"], tp["met"]) == (90, 4.0, 22.5, False)
    single = monitoring.write_throughput(probes.limit(1)).first()
    assert single["span_s"] == 1.0
    fails = {r["target_table"]: r for r in monitoring.write_failures(probes).collect()}
    assert fails["metrics_5min"]["failure_rate"] == 0.2 and fails["user_sessions"]["failed"] == 0


def test_event_mix_lists_every_type(spark):
    from eventlens.model import EVENT_SCHEMA

    empty = spark.createDataFrame([], EVENT_SCHEMA)
    rows = {r["event_type"]: r for r in monitoring.event_mix(empty).collect()}
    assert set(rows) == {"pageview", "purchase", "system_error"}
    assert rows["pageview"]["share"] == 0.0 and rows["pageview"]["deviation"] == -0.7


def test_exact_percentiles_on_many_distinct_values_and_small_runs(spark):
    import random

    rnd = random.Random(7)
    big = [round(rnd.lognormvariate(2, 1), 3) for _ in range(20000)]
    rows = [(i, 1, i % 16, "metrics_5min", T, 50, 0, v) for i, v in enumerate(big)]
    rows += [(100000 + i, 2, 0, "metrics_5min", T, 50, 0, v) for i, v in enumerate([3.0, 1.0, 2.0])]
    rows += [(200000, 3, 0, "metrics_5min", T, 50, 50, None)]
    out = {r["run_id"]: r for r in monitoring.latency_percentiles(spark.createDataFrame(rows, PROBE_SCHEMA)).collect()}
    assert set(out) == {1, 2}
    for run, values in ((1, big), (2, [3.0, 1.0, 2.0])):
        ordered = sorted(values)
        n = len(ordered)
        expected = [ordered[min(n * p // 100, n - 1)] for p in (50, 95, 99)]
        assert [out[run]["p50_ms"], out[run]["p95_ms"], out[run]["p99_ms"]] == expected
        assert out[run]["samples"] == n


def test_percentiles_of_ties_and_extremes(spark):
    inf = float("inf")
    runs = {1: [7.25] * 300 + [1e-300] * 3, 2: [-5.0, -5.5, 0.0, -0.25, 3.0], 3: [1e300, inf, 2.0], 4: [100 + i * 1e-12 for i in range(500)]}
    rows = [(0, run, 0, "metrics_5min", T, 50, 0, v) for run, values in runs.items() for v in values]
    for r in monitoring.latency_percentiles(spark.createDataFrame(rows, PROBE_SCHEMA)).collect():
        ordered = sorted(runs[r["run_id"]])
        assert [r["p50_ms"], r["p95_ms"], r["p99_ms"]] == [ordered[min(len(ordered) * p // 100, len(ordered) - 1)] for p in (50, 95, 99)]
