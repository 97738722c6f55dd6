"""The decoder against a plain-Python reading of the decode rules, message by message."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from eventlens.operators import ingest
from eventlens.sources.tables import read_messages

TEXT = ["event_type", "timestamp", "user_id", "session_id", "page", "item_id", "region", "service", "message", "severity"]
WHOLE = ["duration_ms", "error_code"]
NUMBER = ["amount_usd"]
COLUMNS = ["event_ts", "event_type", "user_id", "session_id", "page", "duration_ms", "item_id", "amount_usd", "region",
           "error_code", "severity", "message"]


def _decode(value):
    if value is None:
        return None
    try:
        payload = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(payload, dict):
        return None
    out = {f: payload.get(f) if isinstance(payload.get(f), str) else None for f in TEXT}
    for f in WHOLE:
        x = payload.get(f)
        out[f] = x if isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31 else None
    for f in NUMBER:
        x = payload.get(f)
        out[f] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
    ts, out["event_ts"] = out["timestamp"], None
    if ts is not None and re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", ts):
        try:
            parsed = dt.datetime.fromisoformat(ts)
            out["event_ts"] = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None) if parsed.tzinfo else parsed
        except ValueError:
            pass
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoder_matches_python(spark, data_dir, folder):
    expected = {}
    for row in pq.read_table(f"{data_dir}/{folder}/event_messages.parquet").to_pylist():
        d = _decode(row["value"])
        if d is None or d["event_type"] not in ("pageview", "purchase", "system_error") or d["event_ts"] is None:
            continue
        region = d["service"] if d["event_type"] == "system_error" else d["region"]
        d["region"] = "unknown" if region is None else region
        expected[(row["topic"], row["partition"], row["offset"])] = tuple(d[c] for c in COLUMNS)
    got = {
        (r["topic"], r["partition"], r["offset"]): tuple(r[c] for c in COLUMNS)
        for r in ingest.decode_events(read_messages(spark, f"{data_dir}/{folder}")).collect()
    }
    assert got == expected
