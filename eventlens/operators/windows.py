"""Tumbling event-time window metrics per event type and region.

The three per-type aggregates (page views, purchases, errors) are fused into one
conditional aggregate: measures that do not apply to a type fall out as NULL
(means and sums) or 0 (severity counts) because their guards never match. Several
widths share one pass: each event is tagged with every width and the partial
aggregate runs map-side before the single shuffle, so a hot key (one region in
one busy window) is reduced inside each task rather than in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numeric import exact_sum
from eventlens.model import METRIC_COLUMNS, SEVERITIES, UNKNOWN


def window_start(ts: Column, width_minutes: Column | int) -> Column:
    """``ts`` floored to an epoch-aligned multiple of the width."""
    width_us = (F.lit(width_minutes) if isinstance(width_minutes, int) else width_minutes).cast("long") * 60_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width_us))


def metric_aggregates() -> list[Column]:
    """The measures of one metrics row, guarded by event type."""
    et = F.col("event_type")
    is_view = et == "pageview"
    is_purchase = et == "purchase"
    is_error = et == "system_error"
    amount = F.when(is_purchase, F.col("amount_usd"))
    aggs = [
        F.count(F.lit(1)).alias("event_count"),
        F.avg(F.when(is_view, F.col("duration_ms"))).alias("avg_duration_ms"),
        exact_sum(amount).alias("purchase_total_usd"),
        (exact_sum(amount) / F.nullif(F.count(amount), F.lit(0))).alias("avg_amount_usd"),
    ]
    for level in SEVERITIES:
        aggs.append(F.count_if(is_error & (F.col("severity") == level)).alias(f"severity_{level}"))
    return aggs


def window_metrics(events: DataFrame, widths: Sequence[int] = (5,), event_time_window: bool = False) -> DataFrame:
    """Metrics rows at each width: one row per width, type, region and non-empty window.

    ``events`` are decoded valid events (``event_type``, ``region``,
    ``event_ts``, ``duration_ms``, ``amount_usd``, ``severity``).
    ``event_time_window`` groups by Spark's ``window`` on ``event_ts`` (one
    width only), which a streaming query with a watermark on ``event_ts`` uses
    to evict the state of closed windows.
    """
    if not widths or any(w <= 0 for w in widths):
        raise ValueError("widths must be positive minutes")
    cols = events.select("event_type", "region", "event_ts", "duration_ms", "amount_usd", "severity")
    if event_time_window:
        if len(widths) != 1:
            raise ValueError("an event-time window grouping takes one width")
        width = int(widths[0])
        grouped = cols.groupBy(F.window("event_ts", f"{width} minutes").alias("_w"), "event_type", "region").agg(
            *metric_aggregates()
        )
        grouped = grouped.select(
            F.lit(width).alias("width_minutes"), "event_type", "region", F.col("_w.start").alias("window_start"),
            *[c for c in grouped.columns if c not in ("_w", "event_type", "region")],
        )
        return _metrics_layout(grouped)
    if len(widths) == 1:
        tagged = cols.withColumn("width_minutes", F.lit(int(widths[0])))
    else:
        tagged = cols.withColumn("width_minutes", F.explode(F.array(*[F.lit(int(w)) for w in widths])))
    tagged = tagged.withColumn("window_start", window_start(F.col("event_ts"), F.col("width_minutes")))
    grouped = tagged.groupBy("width_minutes", "event_type", "region", "window_start").agg(*metric_aggregates())
    return _metrics_layout(grouped)


def _metrics_layout(grouped: DataFrame) -> DataFrame:
    window_end = F.col("window_start") + F.make_dt_interval(mins=F.col("width_minutes"))
    return grouped.select(
        "width_minutes",
        "event_type",
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        "window_start",
        window_end.alias("window_end"),
        *[c for c in METRIC_COLUMNS if c not in ("event_type", "region", "window_start", "window_end", "updated_at")],
    )


def metrics_rows(events: DataFrame, width_minutes: int, updated_at: Column | None = None) -> DataFrame:
    """Metrics rows of one width in the stored layout, stamped with ``updated_at``."""
    rows = window_metrics(events, (width_minutes,)).drop("width_minutes")
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    return rows.withColumn("updated_at", stamp)


def _typed_metrics(events: DataFrame, event_type: str, width_minutes: int) -> DataFrame:
    rows = events.filter(F.col("event_type") == event_type)
    return window_metrics(rows, (width_minutes,)).drop("width_minutes")


def pageview_metrics(events: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Page-view count and mean duration per window and region."""
    return _typed_metrics(events, "pageview", width_minutes)


def purchase_metrics(events: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Purchase count, revenue and mean amount per window and region."""
    return _typed_metrics(events, "purchase", width_minutes)


def error_metrics(events: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Error count and the four severity counts per window and service."""
    return _typed_metrics(events, "system_error", width_minutes)


def combined_metrics(events: DataFrame, width_minutes: int = 5) -> DataFrame:
    """The three per-type aggregates stacked by column name.

    Returns the same rows as the fused :func:`window_metrics`, which computes
    them in one aggregate from one scan; this form exists for callers that
    need one type at a time.
    """
    return (
        pageview_metrics(events, width_minutes)
        .unionByName(purchase_metrics(events, width_minutes))
        .unionByName(error_metrics(events, width_minutes))
    )
