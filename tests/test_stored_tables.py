import datetime as dt

import pytest
from eventlens.model import METRICS_SCHEMA
from eventlens.operators import behaviour, ingest, monitoring, revisions
from eventlens.plans import jobs
from helpers import event, messages, metric_row, revisions_df

T = dt.datetime(2026, 2, 1, 9, 0)


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def events_path(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    jobs.decode_events_job(spark, f"{data_dir}/sf0.001", tables=str(folder))
    return f"{folder}/events"


@pytest.mark.parametrize("job", [jobs.daily_kpis_job, jobs.user_sessions_job, jobs.top_pages_job, jobs.search_events_job, jobs.traffic_anomalies_job])
def test_reports_are_the_same_from_stored_events(spark, data_dir, events_path, job):
    root = f"{data_dir}/sf0.001"
    assert _rows(job(spark, "/nowhere", events_path=events_path)) == _rows(job(spark, root))


def test_a_range_opens_only_its_dates(spark, data_dir, events_path):
    span = {"start": "2026-05-10T06:00:00Z", "end": "2026-05-11T18:00:00Z"}
    found = jobs.top_items_job(spark, "/nowhere", events_path=events_path, **span)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert _rows(found) == _rows(jobs.top_items_job(spark, f"{data_dir}/sf0.001", **span))


def test_reload_replaces_only_its_dates(spark, data_dir):
    root, cut = f"{data_dir}/sf0.001", "2026-05-16T00:00:00Z"
    whole = _rows(jobs.backfill_metrics_job(spark, root))
    assert _rows(jobs.reload_metrics_range_job(spark, root, cut, "2020-01-01", "2030-01-01")) == whole
    before = _rows(jobs.reload_metrics_range_job(spark, root, cut, "2026-05-20", "2026-05-14"))
    part = _rows(jobs.reload_metrics_range_job(spark, root, cut, "2026-05-14", "2026-05-20"))
    inside = lambda r: dt.date(2026, 5, 14) <= r[3].date() <= dt.date(2026, 5, 20)
    assert [r for r in part if inside(r)] == [r for r in whole if inside(r)]
    assert [r for r in part if not inside(r)] == [r for r in before if not inside(r)]


def test_stale_rows_are_those_missing_or_behind(spark):
    rows = [metric_row("system_error", r, T, n, T + dt.timedelta(minutes=n)) for r, n in ((None, 4), ("auth-svc", 5), ("search-svc", 6))]
    older = [metric_row("system_error", None, T, 2, T), rows[1]]
    primary, index = (revisions_df(spark, x, with_doc=False) for x in (rows, older))
    found = revisions.stale_rows(primary, index)
    assert {(r["region"], r["state"], r["indexed_count"]) for r in found.collect()} == {(None, "outdated", 2), ("search-svc", "missing", None)}
    repaired = revisions.upsert_metrics(index, found.select(*METRICS_SCHEMA.fieldNames()))
    assert revisions.stale_rows(primary, repaired).count() == 0


def test_visits_end_after_a_pause_whatever_the_session_id(spark):
    # Made-up visits: 30 minutes apart is still one visit, a microsecond more is not.
    times = ["08:59:00.000000", "09:29:00.000000", "09:59:00.000001", "09:59:00.000001"]
    values = [event("pageview", ts=f"2026-02-01T{t}Z", session_id=f"s-{i}", page=f"/{i}") for i, t in enumerate(times)]
    values.append(event("purchase", ts="2026-02-01T10:05:00Z", session_id=None, amount_usd=0.3))
    visits = behaviour.user_visits(ingest.decode_events(messages(spark, values))).orderBy("visit_no").collect()
    assert [(v["visit_no"], v["pageviews"], v["purchases"], v["session_ids"], v["spent_usd"], v["entry_page"], v["exit_page"]) for v in visits] == [
        (1, 2, 0, 2, 0.0, "/0", "/1"), (2, 2, 1, 2, 0.3, "/2", "/3")]


def test_anomalies_include_silent_hours(spark):
    # Made-up counts at 9 o'clock on eight days and one late event that closes the span.
    def judge(before, last):
        rows = [("pageview", T + dt.timedelta(days=d)) for d in range(7) for _ in range(before)]
        rows += [("pageview", T + dt.timedelta(days=7))] * last + [("purchase", T + dt.timedelta(days=7, hours=1))]
        found = monitoring.traffic_anomalies(spark.createDataFrame(rows, "event_type string, event_ts timestamp"))
        return [(r["events"], r["expected"], r["direction"]) for r in found.collect()]

    assert judge(4, 10) == [] and judge(4, 11) == [(11, 4.0, "high")] and judge(16, 0) == [(0, 16.0, "low")]


def test_search_by_index_finds_the_same_events(spark, data_dir, events_path, tmp_path):
    from eventlens.model import TEXT_INDEX_SCHEMA
    from eventlens.sources import store

    root, index = f"{data_dir}/sf0.001", store.Table(f"{tmp_path}/index", "event_date", TEXT_INDEX_SCHEMA)
    store.write_partitioned(behaviour.event_text_index(spark.read.parquet(events_path)), index, "event_ts", order="term")
    span = {"start": "2026-05-10T06:00:00Z", "end": "2026-05-11T18:00:00Z"}
    for query, more in (("upstream", {"n": 7}), ("PAYMENT-SVC: card", {}), ("/basket", {"event_type": "pageview", "n": 500}), ("/basket", span), ("upstream", {"event_type": "pageview"}), ("  ", {})):
        found = jobs.search_by_index_job(spark, "/nowhere", query, events_path=events_path, index_path=index.path, **more).collect()
        assert found == jobs.search_events_job(spark, root, query, **more).collect(), query
