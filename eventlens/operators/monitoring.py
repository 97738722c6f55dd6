"""Operational reports: ingest rate, traffic mix and skew, lateness, rejects, load tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.model import EVENT_TYPES, EXPECTED_MIX, MESSAGE_KEY, REJECT_REASONS
from eventlens.operators.ingest import distinct_messages


def _stack(df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """One row per named column of a one-row frame: ``(label, value)``."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


def ingest_throughput(messages: DataFrame, interval_s: int = 10) -> DataFrame:
    """Messages and kilobytes per second per epoch-aligned interval of arrival time."""
    if interval_s <= 0:
        raise ValueError("interval must be positive")
    sized = messages.select(*MESSAGE_KEY, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("_size"))
    rows = sized.distinct()
    interval_us = interval_s * 1_000_000
    micros = F.unix_micros("timestamp")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_us)))
    grouped = rows.groupBy(start.alias("interval_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_size").alias("_bytes"),
    )
    return grouped.select(
        "interval_start",
        "messages",
        (F.col("messages") / F.lit(float(interval_s))).alias("events_per_s"),
        (F.col("_bytes") / F.lit(1024.0) / F.lit(float(interval_s))).alias("kb_per_s"),
    )


def traffic_anomalies(events: DataFrame, days: int = 7) -> DataFrame:
    """Hours whose event count is over three standard deviations of a Poisson count from the mean of that hour on the days before.

    Every hourly count also goes to the same hour of the next ``days`` days, so an
    hour without events is judged wherever an earlier day leads to expect some.
    The first ``days`` days and the last hour, which may be incomplete, are not judged.
    """
    hourly = events.groupBy("event_type", F.date_trunc("hour", "event_ts").alias("hour")).agg(F.count("*").alias("n"))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).withColumn("_one", F.lit(1))
    later = hourly.withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(days))))
    judged = later.groupBy("event_type", (F.col("hour") + F.make_dt_interval(days=F.col("after"))).alias("hour_start")).agg(
        F.coalesce(F.sum(F.when(F.col("after") == 0, F.col("n"))), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.when(F.col("after") > 0, F.col("n"))), F.lit(0)).alias("before"),
    )
    inside = (F.col("hour_start") >= F.col("first") + F.make_dt_interval(days=F.lit(days))) & (F.col("hour_start") < F.col("last"))
    expected = F.col("before") / F.lit(float(days))
    odd = F.abs(F.col("events") - expected) > 3 * F.sqrt(F.greatest(expected, F.lit(1.0)))
    rows = judged.withColumn("_one", F.lit(1)).join(F.broadcast(span), "_one").filter(inside & odd)
    direction = F.when(F.col("events") > expected, "high").otherwise("low")
    return rows.select("event_type", "hour_start", "events", expected.alias("expected"), direction.alias("direction"))


def event_mix(events: DataFrame) -> DataFrame:
    """Share of each event type among valid events, beside the expected 70/20/10 mix.

    One global aggregate of conditional counts; every type is listed, even at 0.
    """
    counts = events.agg(*[F.count_if(F.col("event_type") == t).alias(t) for t in EVENT_TYPES])
    rows = _stack(counts, list(EVENT_TYPES), "event_type", "events")
    total = F.sum("events").over(Window.partitionBy(F.lit(0)))
    share = F.when(total > 0, F.col("events") / total.cast("double")).otherwise(F.lit(0.0))
    et = F.col("event_type")
    expected = F.when(et == EVENT_TYPES[0], F.lit(EXPECTED_MIX[EVENT_TYPES[0]]))
    for t in EVENT_TYPES[1:]:
        expected = expected.when(et == t, F.lit(EXPECTED_MIX[t]))
    out = rows.select("event_type", F.col("events").cast("long"), share.alias("share"), expected.alias("expected_share"))
    return out.withColumn("deviation", F.col("share") - F.col("expected_share"))


def hot_keys(messages: DataFrame, n: int = 20) -> DataFrame:
    """Message keys carrying the most traffic; a NULL key is a group of its own."""
    rows = distinct_messages(messages, ["key"])
    grouped = rows.groupBy(F.col("key").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("messages"))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    total = grouped.agg(F.sum("messages").alias("_all")).withColumn("_one", F.lit(1))
    order = [F.col("messages").desc(), F.col("key").asc_nulls_last()]
    top = grouped.orderBy(*order).limit(n).withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "key", "messages", (F.col("messages") / F.col("_all").cast("double")).alias("share"))


# Lateness bands (label, lower bound in seconds, upper bound in seconds), lower bound included.
LATENESS_BANDS = (
    ("early", None, 0.0),
    ("0-1s", 0.0, 1.0),
    ("1s-1m", 1.0, 60.0),
    ("1m-10m", 60.0, 600.0),
    ("10m-1h", 600.0, 3600.0),
    ("1h-1d", 3600.0, 86400.0),
    ("1d+", 86400.0, None),
)


def late_arrival_report(events: DataFrame) -> DataFrame:
    """How late events arrive (arrival minus event time), in seven fixed bands."""
    lateness = (F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    rows = events.select(lateness.alias("_late"))
    aggs = []
    for label, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_late") >= lo)
        if hi is not None:
            cond = cond & (F.col("_late") < hi)
        aggs.append(F.count_if(cond).alias(f"n_{label}"))
        aggs.append(F.max(F.when(cond, F.col("_late"))).alias(f"m_{label}"))
    totals = rows.agg(*aggs, F.count(F.lit(1)).alias("_all"))
    parts = ", ".join(f"'{label}', `n_{label}`, `m_{label}`" for label, _, _ in LATENESS_BANDS)
    out = totals.selectExpr(f"stack({len(LATENESS_BANDS)}, {parts}) as (band, events, max_lateness_s)", "_all")
    share = F.when(F.col("_all") > 0, F.col("events") / F.col("_all").cast("double")).otherwise(F.lit(0.0))
    return out.select("band", F.col("events").cast("long"), share.alias("share"), F.col("max_lateness_s").cast("double"))


def reject_summary(dead: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejected messages per arrival date and reason, and their share of that date's messages."""
    rejected = dead.groupBy(F.to_date("kafka_ts").alias("arrival_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    arrived = distinct_messages(messages, ["timestamp"]).groupBy(F.to_date("timestamp").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("_all")
    )
    joined = rejected.join(arrived, "arrival_date", "left")
    return joined.select(
        "arrival_date",
        "reject_reason",
        "rejected",
        (F.col("rejected") / F.col("_all").cast("double")).alias("share"),
    ).filter(F.col("reject_reason").isin(*REJECT_REASONS))


def _holding(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The range of values that holds each wanted rank, with its ends, and the rank inside it.

    ``counts`` has the values of every run with their number and ``range``; ranges follow the order of the values.
    """
    key = [c for c in ("run_id", "p") if c in counts.columns]
    sums = counts.groupBy(*key, "range").agg(F.sum("number").alias("number"), F.min("v").alias("low"), F.max("v").alias("high"))
    upto = F.sum("number").over(Window.partitionBy(*key).orderBy("range"))
    found = sums.withColumn("upto", upto).join(wanted.select("run_id", "p", "rank"), key)
    first = F.col("upto") - F.col("number")
    found = found.filter((first <= F.col("rank")) & (F.col("rank") < F.col("upto")))
    return found.select("run_id", "p", "range", "low", "high", (F.col("rank") - first).alias("rank"))


def latency_percentiles(probes: DataFrame, limit_ms: float = 50.0, percentiles: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact p50, p95 and p99 of group mean latency per run, and pass/fail on p99.

    The value at 0-based rank ``r = min(floor(n * p / 100), n - 1)`` of each run's
    sorted values. No run is sorted: equal values become one row with their number
    before the shuffle, and running totals over ranges of values tell which range holds
    the rank. Ranges are logarithmic first, then even parts of the one found, and at
    last the single values of the part found there.
    """
    v, number = F.col("v"), F.count(F.lit(1))
    counts = probes.filter(F.col("mean_latency_ms").isNotNull()).groupBy("run_id", F.col("mean_latency_ms").alias("v")).agg(number.alias("number"))
    last = F.lit((1 << 63) - 1)
    by_size = F.when(F.isnan(v), last).otherwise(F.floor(F.signum(v) * F.log2(1 + F.abs(v)) * 64))
    runs = counts.groupBy("run_id").agg(F.sum("number").alias("n"))
    ranks = F.array(*[F.struct(F.lit(p).alias("p"), F.least(F.floor(F.col("n") * p / 100), F.col("n") - 1).cast("long").alias("rank")) for p in percentiles])
    found = _holding(counts.withColumn("range", by_size), runs.select("run_id", F.inline(ranks)))
    even = F.coalesce(F.floor((v - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0)) * 4096), F.lit(0))
    inside = counts.withColumn("range", by_size).join(found, ["run_id", "range"]).withColumn("range", even)
    part = _holding(inside, found)
    values = inside.drop("low", "high", "rank").join(part.select("run_id", "p", "range"), ["run_id", "p", "range"]).withColumn("range", v)
    value = _holding(values, part).groupBy("run_id").pivot("p", list(percentiles)).agg(F.first("low"))
    return value.join(runs, "run_id").select(
        "run_id",
        F.col("n").cast("long").alias("samples"),
        *[F.col(str(p)).cast("double").alias(f"p{p}_ms") for p in percentiles],
        (F.col(str(percentiles[-1])) <= F.lit(limit_ms)).alias("passed"),
    )


def latency_percentiles_approx(probes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of latency per target table, for very large probe sets.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy`` of the count), merged map-side, so no group is ever sorted.
    Ranks are asked for a hair above each percentage: a value whose rank is a
    whole number would otherwise come out one rank low.
    """
    vals = probes.filter(F.col("mean_latency_ms").isNotNull())
    q = F.percentile_approx("mean_latency_ms", [p + 1e-9 for p in (0.50, 0.95, 0.99)], accuracy)
    out = vals.groupBy("target_table").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    return out.select(
        "target_table",
        F.col("samples").cast("long"),
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def write_throughput(probes: DataFrame, target: float = 10_000.0) -> DataFrame:
    """Rows written per second of each load run, beside the target rate."""
    grouped = probes.groupBy("run_id").agg(
        (F.sum("rows_written") - F.sum("failed_rows")).cast("long").alias("rows"),
        F.min("started_at").alias("_first"),
        F.max("started_at").alias("_last"),
    )
    span = F.greatest((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6), F.lit(1.0))
    out = grouped.select("run_id", "rows", span.alias("span_s"))
    out = out.withColumn("rows_per_s", F.col("rows") / F.col("span_s"))
    return out.withColumn("met", F.col("rows_per_s") >= F.lit(float(target)))


def write_failures(probes: DataFrame) -> DataFrame:
    """Failed writes per load run and target table."""
    grouped = probes.groupBy("run_id", "target_table").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("rows_written").cast("long").alias("rows"),
        F.sum("failed_rows").cast("long").alias("failed"),
    )
    rate = F.when(F.col("rows") > 0, F.col("failed") / F.col("rows").cast("double")).otherwise(F.lit(0.0))
    return grouped.withColumn("failure_rate", rate)


def error_bursts(events: DataFrame, min_errors: int = 5, width_minutes: int = 1) -> DataFrame:
    """Minutes in which one service logged at least ``min_errors`` errors.

    Errors come in short bursts; this lists them per service (``unknown`` when
    the service is missing) with the error and critical counts. A partial
    aggregate per (service, minute), so a busy service is reduced map-side.
    """
    if min_errors < 1:
        raise ValueError("min_errors must be at least 1")
    width_us = width_minutes * 60_000_000
    micros = F.unix_micros("event_ts")
    minute = F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))
    errors = events.filter(F.col("event_type") == "system_error")
    grouped = errors.groupBy(F.col("region").alias("service"), minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("errors"), F.count_if(F.col("severity") == "critical").alias("critical")
    )
    return grouped.filter(F.col("errors") >= min_errors)
