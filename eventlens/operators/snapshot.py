"""Live KPIs: current stats, the snapshot pushed to dashboards, and its history.

The snapshot is a fold of the current stats: counts per event type over the
trailing 10 minutes, revenue over the purchase type's latest rows and the error
rate. Chart points flatten pushed snapshots. Per-node history uses ranking
windows whose row limit Spark applies before the shuffle, and gap detection
buckets time so no node's whole history lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.numeric import exact_sum, gauge, health_band, money_2dp, percent_2dp
from eventlens.functions.timeutil import Instant, date_lit, to_utc, ts_lit
from eventlens.operators.windows import window_start as floor_to_width

# Columns of a current-stats ``latest`` entry: a metrics row without window_end and updated_at.
LATEST_FIELDS = (
    "event_type",
    "region",
    "window_start",
    "event_count",
    "avg_duration_ms",
    "purchase_total_usd",
    "avg_amount_usd",
    "severity_info",
    "severity_warning",
    "severity_error",
    "severity_critical",
)


def current_stats(
    current: DataFrame,
    as_of: Instant,
    lookback: dt.timedelta = dt.timedelta(minutes=10),
    latest_n: int = 5,
) -> DataFrame:
    """Per event type over rows with ``window_start >= as_of - lookback``.

    ``total_count`` sums ``event_count``; ``latest`` holds the ``latest_n``
    newest rows (window_start descending, region ascending); Spark applies that
    limit before the shuffle. Every type has a row. There is no upper bound on window_start; to replay a past
    moment, cut the input at that moment first.
    """
    cutoff = to_utc(as_of) - lookback
    day = F.col("window_date") if "window_date" in current.columns else F.to_date("window_start")
    rows = current.filter((F.col("window_start") >= ts_lit(cutoff)) & (day >= date_lit(cutoff)))
    order = Window.partitionBy("event_type").orderBy(F.col("window_start").desc(), F.col("region").asc_nulls_last())
    ranked = rows.withColumn("_pos", F.row_number().over(order))
    newest = ranked.filter(F.col("_pos") <= latest_n)
    entry = F.struct(F.col("_pos"), *[F.col(c) for c in LATEST_FIELDS])
    totals = rows.groupBy("event_type").agg(F.sum("event_count").cast("long").alias("total_count"))
    lists = newest.groupBy("event_type").agg(F.array_sort(F.collect_list(entry)).alias("_latest"))
    stats = totals.join(lists, "event_type").withColumn("latest", F.transform("_latest", lambda e: e.dropFields("_pos")))
    return stats.select("event_type", "total_count", "latest")


def live_snapshot(stats: DataFrame, as_of: Instant) -> DataFrame:
    """One KPI row: ts, counts per type, latest revenue and error rate.

    Revenue sums ``purchase_total_usd`` over the purchase type's latest rows
    (NULL as 0); the error rate is ``100 * system_error / all``; both rounded
    half up to 2 decimals. No stats give an empty map and zeros.
    """
    is_purchase = F.col("event_type") == "purchase"
    amounts = F.transform("latest", lambda e: F.coalesce(e["purchase_total_usd"], F.lit(0.0)))
    exact = F.aggregate(amounts, F.lit(0).cast("decimal(38,10)"), lambda acc, x: F.try_add(acc, x.try_cast("decimal(38,10)")).try_cast("decimal(38,10)"))
    revenue = F.coalesce(exact.cast("double"), F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x))
    folded = stats.agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "total_count"))).alias("event_type_counts"),
        F.coalesce(F.sum(F.when(is_purchase, revenue)), F.lit(0.0)).alias("_revenue"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "system_error", F.col("total_count"))), F.lit(0)).alias("_errors"),
        F.coalesce(F.sum("total_count"), F.lit(0)).alias("_all"),
    )
    return folded.select(
        ts_lit(as_of).alias("ts"),
        "event_type_counts",
        money_2dp(F.col("_revenue")).alias("purchase_total_usd"),
        percent_2dp(F.col("_errors"), F.col("_all")).alias("error_rate"),
    )


def live_point(snapshots: DataFrame) -> DataFrame:
    """Each pushed snapshot as a chart point; missing keys count 0."""
    counts = F.col("event_type_counts")

    def count_of(key: str) -> Column:
        return F.coalesce(F.try_element_at(counts, F.lit(key)), F.lit(0)).cast("long")

    total = F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))
    return snapshots.select(
        "api_node",
        "ts",
        count_of("pageview").alias("pageview"),
        count_of("purchase").alias("purchase"),
        count_of("system_error").alias("system_error"),
        F.coalesce(total, F.lit(0)).cast("long").alias("total"),
        F.col("error_rate").cast("double").alias("error_rate"),
        F.col("purchase_total_usd").cast("double").alias("purchase_usd"),
    )


def live_history(points: DataFrame, n: int = 60, as_of: Instant | None = None) -> DataFrame:
    """The last ``n`` points per API node, numbered from 1 (oldest).

    Equal times are ordered by total, then error rate, then revenue, larger
    counting as later. The per-node limit runs before the shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = points if as_of is None else points.filter(F.col("ts") <= ts_lit(as_of))
    newest = Window.partitionBy("api_node").orderBy(
        F.col("ts").desc(), F.col("total").desc(), F.col("error_rate").desc(), F.col("purchase_usd").desc()
    )
    kept = rows.withColumn("_pos", F.row_number().over(newest)).filter(F.col("_pos") <= n)
    kept = kept.withColumn("_kept", F.count(F.lit(1)).over(Window.partitionBy("api_node")))
    seq = (F.col("_kept") - F.col("_pos") + 1).cast("int")
    return kept.select(
        "api_node", seq.alias("seq"), "ts", "pageview", "purchase", "system_error", "total", "error_rate", "purchase_usd"
    )


def error_rate_band(snapshots: DataFrame) -> DataFrame:
    """Gauge value (error rate clamped to 0..20) and health band per snapshot."""
    rate = F.col("error_rate").cast("double")
    return snapshots.select("api_node", "ts", rate.alias("error_rate"), gauge(rate).alias("gauge"), health_band(rate).alias("band"))


def consecutive_gaps(df: DataFrame, key: str, ts: str, bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Pairs of consecutive distinct times per key: ``key, gap_start, gap_end``.

    Times are grouped into buckets: neighbours inside a bucket come from a
    window over ``(key, bucket)``, and the pairs that cross buckets come from a
    second, small window over one (first, last) row per bucket. A key with a
    huge history is thus spread over many tasks.
    """
    bucket_us = int(bucket.total_seconds() * 1_000_000)
    times = df.select(F.col(key).alias("_k"), F.col(ts).alias("_t")).distinct()
    times = times.withColumn("_b", F.floor(F.unix_micros("_t") / F.lit(bucket_us)))
    inner_w = Window.partitionBy("_k", "_b").orderBy("_t")
    inner = times.select("_k", F.lag("_t").over(inner_w).alias("gap_start"), F.col("_t").alias("gap_end"))
    inner = inner.filter(F.col("gap_start").isNotNull())
    edges = times.groupBy("_k", "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    across_w = Window.partitionBy("_k").orderBy("_b")
    across = edges.select("_k", F.lag("_last").over(across_w).alias("gap_start"), F.col("_first").alias("gap_end"))
    across = across.filter(F.col("gap_start").isNotNull())
    return inner.unionByName(across).withColumnRenamed("_k", key)


def live_push_gaps(snapshots: DataFrame, limit_s: float = 1.5) -> DataFrame:
    """Pauses in each node's live feed longer than ``limit_s`` seconds."""
    pairs = consecutive_gaps(snapshots, "api_node", "ts")
    gap_s = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return pairs.select("api_node", "gap_start", "gap_end", gap_s.alias("gap_s")).filter(F.col("gap_s") > limit_s)


def snapshot_series(current: DataFrame, lookback_minutes: int = 10, step_minutes: int = 5) -> DataFrame:
    """Trailing KPIs at every tick with data: rows with ``T - lookback <= window_start < T``.

    Each row is tagged with the ticks it falls under and one aggregate per tick
    follows, so the replay is a single partial-aggregated shuffle.
    """
    if lookback_minutes % step_minutes:
        raise ValueError("lookback must be a multiple of the step")
    ticks_per_row = lookback_minutes // step_minutes
    first_tick = floor_to_width(F.col("window_start"), step_minutes) + F.make_dt_interval(mins=F.lit(step_minutes))
    offsets = F.sequence(F.lit(0), F.lit(ticks_per_row - 1))
    tagged = current.select(
        "event_type",
        "event_count",
        "purchase_total_usd",
        F.explode(F.transform(offsets, lambda k: first_tick + F.make_dt_interval(mins=k * step_minutes))).alias("ts"),
    )
    et = F.col("event_type")

    def count_of(name: str) -> Column:
        return F.coalesce(F.sum(F.when(et == name, F.col("event_count"))), F.lit(0)).cast("long")

    agg = tagged.groupBy("ts").agg(
        count_of("pageview").alias("pageview"),
        count_of("purchase").alias("purchase"),
        count_of("system_error").alias("system_error"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(exact_sum(F.col("purchase_total_usd")), F.lit(0.0)).alias("_usd"),
    )
    return agg.select(
        "ts",
        "pageview",
        "purchase",
        "system_error",
        "total",
        percent_2dp(F.col("system_error"), F.col("total")).alias("error_rate"),
        money_2dp(F.col("_usd")).alias("purchase_usd"),
    )
