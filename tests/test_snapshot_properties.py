"""current_stats and live_snapshot against a plain-Python version on random rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.model import METRICS_SCHEMA
from eventlens.operators import snapshot

AS_OF = dt.datetime(2026, 6, 24, 12, 0)
TYPES = ["pageview", "purchase", "system_error"]
REGIONS = [None, "ap-south", "eu-west", "unknown", "us-east"]

row = st.tuples(
    st.sampled_from(TYPES),
    st.sampled_from(REGIONS),
    st.integers(min_value=-4, max_value=3),
    st.integers(min_value=0, max_value=50),
    st.one_of(st.none(), st.sampled_from([0.0, 1.005, 2.675, 10.1, 99.99])),
)


def _expected(rows):
    recent = [r for r in rows if r[2] >= -2]
    totals = {}
    for t, _, _, n, _ in recent:
        totals[t] = totals.get(t, 0) + n
    purchases = sorted((r for r in recent if r[0] == "purchase"), key=lambda r: (-r[2], r[1] is None, r[1] or ""))
    revenue = sum((Decimal(repr(r[4] or 0.0)) for r in purchases[:5]), Decimal(0))
    revenue = float(revenue.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    total = sum(totals.values())
    errors = totals.get("system_error", 0)
    rate = float((Decimal(100 * errors) / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if total else 0.0
    return totals, revenue, rate


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=14))
def test_snapshot_matches_python(spark, rows):
    # Keys must be unique per (type, region, window), as in a compacted table.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            unique.append(r)
    data = []
    for t, region, slot, n, usd in unique:
        start = AS_OF + dt.timedelta(minutes=5 * slot)
        data.append((t, region, start, start + dt.timedelta(minutes=5), n, None, usd if t == "purchase" else None,
                     None, 0, 0, 0, 0, AS_OF))
    current = spark.createDataFrame(data, METRICS_SCHEMA)
    got = snapshot.live_snapshot(snapshot.current_stats(current, AS_OF), AS_OF).first()
    totals, revenue, rate = _expected(unique)
    assert dict(got["event_type_counts"]) == totals
    assert got["purchase_total_usd"] == revenue
    assert got["error_rate"] == rate
