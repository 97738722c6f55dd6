"""Builders for small test inputs.

Every message, user id, session id and amount built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from eventlens.model import MESSAGE_SCHEMA, METRICS_SCHEMA, REVISION_SCHEMA

T0 = dt.datetime(2026, 6, 24, 12, 0, 0)


def payload(**fields) -> bytes:
    return json.dumps(fields).encode()


def messages(spark, values, start_offset=0, arrival=None):
    """Broker messages with the given raw values (bytes or None), one offset each."""
    rows = []
    for i, value in enumerate(values):
        ts = arrival or (T0 + dt.timedelta(seconds=i))
        rows.append((None, value, "app-events", 0, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def event(event_type="pageview", ts="2026-06-24T12:00:00.000+00:00", **fields) -> bytes:
    base = {"event_type": event_type, "timestamp": ts}
    if event_type == "pageview":
        base.update(user_id="u-000000000001", session_id="s-000000000001", page="/", duration_ms=1000)
    elif event_type == "purchase":
        base.update(user_id="u-000000000001", session_id="s-000000000001", item_id="item-1", amount_usd=100.0, region="us-east")
    elif event_type == "system_error":
        base.update(service="api-gateway", error_code=500, message="api-gateway: upstream failed", severity="error")
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...}).encode()


def metric_row(event_type, region, start, count, updated, **measures):
    row = {f.name: None for f in METRICS_SCHEMA.fields}
    row.update(
        event_type=event_type, region=region, window_start=start, window_end=start + dt.timedelta(minutes=5),
        event_count=count, severity_info=0, severity_warning=0, severity_error=0, severity_critical=0, updated_at=updated,
    )
    row.update(measures)
    return row


def revisions_df(spark, rows, with_doc=True):
    schema = REVISION_SCHEMA if with_doc else METRICS_SCHEMA
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        if with_doc:
            r.setdefault("doc_id", f"doc{i:04d}")
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)
