"""Dashboard queries over current metrics: time series, top-N and lookups.

Parameters are checked before any plan is built; a bad value raises
``ValueError``. Ranges test ``window_start`` with both ends inclusive, and the
same range is also stated on the window date so that a table partitioned by
``window_date`` is pruned at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeutil import Instant, date_lit, to_utc, ts_lit
from eventlens.model import DIMENSIONS, DURATIONS, GRANULARITIES, METRICS
from eventlens.operators.windows import window_start as floor_to_width


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, not {metric!r}")
    return METRICS[metric][0]


def check_granularity(granularity: str) -> int:
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {sorted(GRANULARITIES)}, not {granularity!r}")
    return GRANULARITIES[granularity]


def check_dimension(dimension: str) -> str:
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {list(DIMENSIONS)}, not {dimension!r}")
    return dimension


def check_duration(duration: str) -> int:
    if duration not in DURATIONS:
        raise ValueError(f"duration must be one of {sorted(DURATIONS)}, not {duration!r}")
    return DURATIONS[duration]


def check_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= 100:
        raise ValueError(f"limit must be an integer from 1 to 100, not {limit!r}")
    return limit


def _day(df: DataFrame) -> Column:
    return F.col("window_date") if "window_date" in df.columns else F.to_date("window_start")


def in_range(df: DataFrame, start: Instant | None, end: Instant | None) -> DataFrame:
    """Rows with ``start <= window_start <= end`` (an open side when None).

    The same bound is stated on the window date; on a table partitioned by
    ``window_date`` that predicate prunes partitions at the scan.
    """
    day = _day(df)
    if start is not None:
        df = df.filter((F.col("window_start") >= ts_lit(start)) & (day >= date_lit(start)))
    if end is not None:
        df = df.filter((F.col("window_start") <= ts_lit(end)) & (day <= date_lit(end)))
    return df


def _dimension_filters(event_type: str | None, region: str | None) -> Column:
    cond = F.lit(True)
    if event_type:
        cond = cond & (F.col("event_type") == event_type)
    if region:
        cond = cond & (F.col("region") == region)
    return cond


def metrics_timeseries(
    current: DataFrame,
    metric: str = "event_count",
    granularity: str = "5m",
    start: Instant | None = None,
    end: Instant | None = None,
    event_type: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """One metric re-bucketed over a range: ``timestamp, value`` ascending.

    Sum metrics give every bucket from the first to the last matching one, 0
    where nothing matched. Mean metrics average the stored means, unweighted,
    and leave out buckets without one. No matching rows gives no rows.
    """
    reducer = check_metric(metric)
    width = check_granularity(granularity)
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    rows = in_range(current, start, end).filter(_dimension_filters(event_type, region))
    bucketed = rows.select(floor_to_width(F.col("window_start"), width).alias("timestamp"), F.col(metric).alias("v"))
    if reducer == "avg":
        out = bucketed.groupBy("timestamp").agg(F.avg("v").alias("value")).filter(F.col("value").isNotNull())
        return out.select("timestamp", F.col("value").cast("double")).orderBy("timestamp")
    sums = bucketed.groupBy("timestamp").agg(F.coalesce(F.sum("v").cast("double"), F.lit(0.0)).alias("value"))
    return _gap_filled(sums, width).orderBy("timestamp")


def _gap_filled(sums: DataFrame, width_minutes: int) -> DataFrame:
    """Adds zero buckets between the first and last bucket without a join.

    The calendar has one row per bucket of the queried span, bounded by the
    range and granularity, never by the data volume.
    """
    bounds = sums.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    step = F.make_dt_interval(mins=F.lit(width_minutes))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", step)).alias("timestamp"), F.lit(0.0).alias("value")
    )
    both = sums.unionByName(calendar)
    return both.groupBy("timestamp").agg(F.sum("value").alias("value"))


def metrics_timeseries_weighted(
    current: DataFrame,
    metric: str = "avg_duration_ms",
    granularity: str = "5m",
    start: Instant | None = None,
    end: Instant | None = None,
    event_type: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Mean metric per bucket weighted by event count: ``sum(mean * n) / sum(n)``."""
    if check_metric(metric) != "avg":
        raise ValueError("weighted series need a mean metric: avg_duration_ms or avg_amount_usd")
    width = check_granularity(granularity)
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    rows = in_range(current, start, end).filter(_dimension_filters(event_type, region)).filter(F.col(metric).isNotNull())
    bucketed = rows.select(
        floor_to_width(F.col("window_start"), width).alias("timestamp"),
        (F.col(metric) * F.col("event_count")).alias("weighted"),
        F.col("event_count").alias("n"),
    )
    out = bucketed.groupBy("timestamp").agg(
        F.try_divide(F.sum("weighted"), F.sum("n").cast("double")).alias("value")
    )
    return out.filter(F.col("value").isNotNull()).orderBy("timestamp")


def metrics_top_n(
    current: DataFrame,
    metric: str = "event_count",
    dimension: str = "region",
    limit: int = 10,
    duration: str = "1h",
    as_of: Instant | None = None,
) -> DataFrame:
    """Rank a dimension by a metric over ``[as_of - duration, as_of]``: rank, key, value.

    Sums score 0 when every value is NULL; means stay NULL and sort last. Ties
    go to the smaller key. The ranking is a distributed top-k.
    """
    reducer = check_metric(metric)
    dim = check_dimension(dimension)
    minutes = check_duration(duration)
    n = check_limit(limit)
    if as_of is None:
        raise ValueError("as_of is required")
    end = to_utc(as_of)
    start = end - dt.timedelta(minutes=minutes)
    rows = in_range(current, start, end).filter(F.col(dim).isNotNull())
    if reducer == "avg":
        value = F.avg(metric).cast("double")
    else:
        value = F.coalesce(F.sum(metric).cast("double"), F.lit(0.0))
    grouped = rows.groupBy(F.col(dim).alias("key")).agg(value.alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("key").asc()]
    top = grouped.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "key", "value").orderBy("rank")


def metrics_lookup(
    current: DataFrame, event_type: str, region: str, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Stored rows of one type and region with ``start <= window_start <= end``.

    Without a range, the whole stored span.
    """
    rows = current.filter((F.col("event_type") == event_type) & (F.col("region") == region))
    return in_range(rows, start, end).orderBy("window_start")
