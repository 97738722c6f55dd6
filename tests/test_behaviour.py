import datetime as dt

from eventlens.operators import behaviour, ingest
from helpers import event, messages


def _events(spark, values):
    return ingest.decode_events(messages(spark, values))


def test_sessions(spark):
    values = [
        event("pageview", ts="2026-06-24T12:00:00Z", page="/a", duration_ms=100),
        event("pageview", ts="2026-06-24T12:05:00Z", page="/b", duration_ms=None),
        event("pageview", ts="2026-06-24T12:05:00Z", page="/c", duration_ms=50),
        event("purchase", ts="2026-06-24T12:06:00Z", amount_usd=9.5),
        event("pageview", ts="2026-06-24T12:07:00Z", page=None),
        event("pageview", ts="2026-06-24T12:08:00Z", session_id=None),
    ]
    rows = behaviour.user_sessions(_events(spark, values)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["page_count"], r["purchase_count"], r["total_duration_ms"], r["total_spent_usd"], r["last_page"]) == (4, 1, 1150, 9.5, "/c")


def test_funnel_requires_strictly_later_step(spark):
    values = [
        event("pageview", ts="2026-06-24T12:00:00Z", user_id="u-1"),
        event("purchase", ts="2026-06-24T12:01:00Z", user_id="u-1"),
        event("purchase", ts="2026-06-24T12:00:00Z", user_id="u-2"),
        event("pageview", ts="2026-06-24T12:00:00Z", user_id="u-2"),
        event("pageview", ts="2026-06-24T12:00:00Z", user_id="u-3"),
    ]
    out = [(r["step"], r["event_type"], r["users"], r["rate"]) for r in behaviour.conversion_funnel(_events(spark, values)).collect()]
    assert out == [(1, "pageview", 3, 1.0), (2, "purchase", 1, 1 / 3)]


def test_search_tokens(spark):
    values = [
        event("system_error", message="payment-svc: card declined upstream"),
        event("system_error", message="payment-svc:card declined"),
        event("pageview", page="/basket"),
        event("pageview", page="/basket?x=1"),
    ]
    ev = _events(spark, values)
    assert [r["offset"] for r in behaviour.search_events(ev, "PAYMENT-SVC: card").collect()] == [0]
    assert [r["offset"] for r in behaviour.search_events(ev, "/basket").collect()] == [2]
    assert behaviour.search_events(ev, "   ").count() == 0


def test_top_items_order(spark):
    values = [event("purchase", item_id="item-2", amount_usd=5.0), event("purchase", item_id="item-1", amount_usd=5.0),
              event("purchase", item_id="item-3", amount_usd=None)]
    out = [(r["rank"], r["item_id"], r["revenue_usd"]) for r in behaviour.top_items(_events(spark, values)).collect()]
    assert out == [(1, "item-1", 5.0), (2, "item-2", 5.0), (3, "item-3", 0.0)]


def test_session_length_bands(spark):
    import datetime as dt

    from eventlens.model import SESSION_SCHEMA

    t = dt.datetime(2026, 6, 24, 12, 0)
    rows = [
        ("u-1", "s-1", t, t, 1, 0, 0, 0.0, "/"),
        ("u-1", "s-2", t, t + dt.timedelta(seconds=30), 2, 0, 0, 0.0, "/"),
        ("u-2", "s-3", t, t + dt.timedelta(minutes=5), 3, 1, 0, 1.0, "/"),
        ("u-2", "s-4", t, t + dt.timedelta(hours=3), 4, 2, 0, 1.0, "/"),
    ]
    out = {r["band"]: r for r in behaviour.session_length_report(spark.createDataFrame(rows, SESSION_SCHEMA)).collect()}
    assert list(out) == ["single event", "under 1m", "1m-5m", "5m-30m", "30m-2h", "2h+"]
    assert [out[b]["sessions"] for b in out] == [1, 1, 0, 1, 0, 1]
    assert out["5m-30m"]["avg_pages"] == 3.0 and out["1m-5m"]["avg_pages"] is None
    assert out["2h+"]["share"] == 0.25


def test_error_bursts_threshold(spark):
    from eventlens.operators import monitoring

    values = [event("system_error", ts=f"2026-06-24T12:00:{s:02d}Z", severity="critical" if s < 2 else "error") for s in range(5)]
    values += [event("system_error", ts="2026-06-24T12:01:00Z", service="auth-svc")]
    rows = monitoring.error_bursts(_events(spark, values)).collect()
    assert [(r["service"], r["errors"], r["critical"]) for r in rows] == [("api-gateway", 5, 2)]


def test_text_index_finds_what_the_search_finds(spark):
    # Made-up messages: repeated terms, mixed case, odd white space and no text at all.
    rows = [("Disk FULL disk\tfull", "/a"), ("disk ok", None), (None, "/A  /a"), (None, None), (" \n", ""), ("Été  full", "disk")]
    events = spark.createDataFrame(
        [("t", 0, i, dt.datetime(2026, 5, 1, i), "pageview", page, message) for i, (message, page) in enumerate(rows)],
        "topic string, partition int, offset long, event_ts timestamp, event_type string, page string, message string",
    )
    index = {(r.offset, r.term): r.occurrences for r in behaviour.event_text_index(events).collect()}
    assert index == {
        (0, "disk"): 2, (0, "full"): 2, (0, "/a"): 1, (1, "disk"): 1, (1, "ok"): 1, (2, "/a"): 2, (5, "été"): 1, (5, "full"): 1, (5, "disk"): 1,
    }
    for query in ("DISK full", "/a", "été", "absent"):
        terms = behaviour.search_terms(query)
        assert {r.offset for r in behaviour.search_events(events, query).collect()} == {i for i in range(len(rows)) if all((i, t) in index for t in terms)}


def test_joins_of_decoded_events_send_no_side_to_every_task(spark):
    events = ingest.decode_events(messages(spark, [event()]))
    for report in (behaviour.user_visits(events), behaviour.conversion_funnel(events)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
