import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators import revisions
from helpers import metric_row, revisions_df

W = dt.datetime(2026, 4, 1, 12, 0)


def test_last_write_wins_not_the_sum(spark):
    rows = [
        metric_row("pageview", "unknown", W, 2, W + dt.timedelta(minutes=1)),
        metric_row("pageview", "unknown", W, 3, W + dt.timedelta(minutes=2)),
    ]
    current = revisions.compact_metrics(revisions_df(spark, rows)).collect()
    assert len(current) == 1 and current[0]["event_count"] == 3


def test_ties_and_null_region(spark):
    t = W + dt.timedelta(minutes=1)
    rows = [
        metric_row("system_error", None, W, 4, t, doc_id="b"),
        metric_row("system_error", None, W, 5, t, doc_id="c"),
        metric_row("system_error", None, W, 5, t, doc_id="a", severity_error=1),
        metric_row("system_error", "auth-svc", W, 1, t, doc_id="d"),
    ]
    current = {r["region"]: r for r in revisions.compact_metrics(revisions_df(spark, rows)).collect()}
    assert current[None]["event_count"] == 5 and current[None]["severity_error"] == 1
    assert current["auth-svc"]["event_count"] == 1


def test_compaction_is_idempotent_and_ignores_repeats(spark, data_dir):
    from eventlens.sources.tables import read_revisions

    log = read_revisions(spark, f"{data_dir}/sf0.001")
    once = revisions.compact_metrics(log)
    twice = revisions.compact_metrics(once)
    repeated = revisions.compact_metrics(log.unionByName(log))
    for other in (twice, repeated):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0


def test_upsert_equals_compaction_for_any_cut(spark, data_dir):
    from eventlens.functions.timeutil import ts_lit
    from eventlens.sources.tables import read_revisions

    log = read_revisions(spark, f"{data_dir}/sf0.01")
    full = revisions.compact_metrics(log)
    for cut in ("2026-02-01T00:00:00Z", "2026-04-27T18:37:00Z"):
        current = revisions.compact_metrics(log.filter(F.col("updated_at") < ts_lit(cut)))
        batch = log.filter(F.col("updated_at") >= ts_lit(cut))
        merged = revisions.upsert_metrics(current, batch)
        again = revisions.upsert_metrics(merged, batch)
        for out in (merged, again):
            assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0


def test_conform_violations(spark):
    rows = [
        metric_row("pageview", None, W, 1, W, purchase_total_usd=5.0),
        metric_row("system_error", "auth-svc", W + dt.timedelta(minutes=1), 1, W, severity_error=2),
        metric_row("purchase", "us-east", W, 1, W, purchase_total_usd=5.0, avg_amount_usd=5.0),
    ]
    out = {r["doc_id"]: r["violations"] for r in revisions.conform_metrics(revisions_df(spark, rows)).collect()}
    assert out["doc0000"] == ["region_null", "measure_on_wrong_type"]
    assert out["doc0001"] == ["window_misaligned", "severity_over_count"]
    assert out["doc0002"] == []


def test_expiry_judged_after_latest_revision(spark):
    as_of = dt.datetime(2026, 4, 15)
    old = as_of - dt.timedelta(days=100)
    rows = [
        metric_row("pageview", "unknown", W, 1, old),
        metric_row("pageview", "unknown", W, 2, as_of - dt.timedelta(days=90)),
        metric_row("pageview", "us-east", W, 1, as_of - dt.timedelta(days=89)),
    ]
    current = revisions.compact_metrics(revisions_df(spark, rows))
    kept = revisions.expire_rows(current, as_of).collect()
    assert [r["region"] for r in kept] == ["us-east"]


def test_segment_actions(spark):
    as_of = dt.datetime(2026, 4, 15)
    rows = [
        metric_row("pageview", "unknown", W, 1, dt.datetime(2026, 1, 14, 23, 0)),
        metric_row("pageview", "unknown", W, 1, dt.datetime(2026, 1, 15, 1, 0)),
    ]
    report = {r["segment_date"].isoformat(): r["action"] for r in revisions.segment_report(revisions_df(spark, rows), as_of).collect()}
    assert report == {"2026-01-14": "delete", "2026-01-15": "keep"}


def test_missing_windows(spark):
    rows = [metric_row("pageview", "unknown", W + dt.timedelta(minutes=m), 1, W) for m in (0, 5, 20)]
    r = revisions.missing_windows(revisions.compact_metrics(revisions_df(spark, rows))).first()
    assert (r["present"], r["expected"], r["missing"]) == (3, 5, 2)
