"""The metric revision log and the current-metrics table derived from it.

Every micro-batch appends the running totals it emitted, so one metric key has
many revisions. The current value of a key is its last write: the revision with
the greatest ``updated_at``, ties to the greater ``event_count``, then the
smaller ``doc_id``. That ordering is total, so compaction is deterministic and
idempotent, and copies indexed twice are harmless.

The ranking window is partitioned by the key plus its window date. The date is
a function of ``window_start``, so the result is the same; when the log is
stored partitioned by ``window_date``, a filter on that column passes through
the window to the scan and prunes date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventlens.functions.numeric import exact_sum
from eventlens.functions.timeutil import Instant, interval_lit, to_utc, ts_lit
from eventlens.model import DAILY_SCHEMA, METRIC_COLUMNS, METRIC_KEY, METRICS_SCHEMA, REVISION_SCHEMA


def window_date(col: str = "window_start") -> Column:
    return F.to_date(F.col(col))


def date_of(df: DataFrame) -> Column:
    """The window date of each row: the stored ``window_date`` partition column
    when the frame has one (so date filters prune partitions), else derived."""
    return F.col("window_date") if "window_date" in df.columns else window_date()


def _key_window(df: DataFrame) -> Window:
    return Window.partitionBy(date_of(df), *[F.col(c) for c in METRIC_KEY])


def _latest_first(df: DataFrame, *tiebreaks: Column) -> Window:
    return _key_window(df).orderBy(F.col("updated_at").desc(), F.col("event_count").desc(), *tiebreaks)


def _with_date(df: DataFrame) -> list[str]:
    return [*METRIC_COLUMNS, "window_date"] if "window_date" in df.columns else list(METRIC_COLUMNS)


def compact_metrics(revisions: DataFrame) -> DataFrame:
    """One current row per event type, region and window: the last write wins.

    A NULL region is a key value of its own. The 13 metric columns are copied
    unchanged from the chosen revision; a stored ``window_date`` partition
    column is kept, so later date filters pass through the ranking window to
    the scan.
    """
    has_doc = "doc_id" in revisions.columns
    tiebreak = F.col("doc_id").asc() if has_doc else F.lit(0).asc()
    ranked = revisions.withColumn("_rank", F.row_number().over(_latest_first(revisions, tiebreak)))
    return ranked.filter(F.col("_rank") == 1).select(*_with_date(revisions))


def stale_rows(primary: DataFrame, index: DataFrame) -> DataFrame:
    """Rows of ``primary`` that ``index`` lacks or holds with an earlier write, with their ``state`` and ``indexed_count``."""
    held = index.select(*[F.col(k).alias(f"_{k}") for k in METRIC_KEY], F.col("event_count").alias("indexed_count"), F.col("updated_at").alias("_updated_at"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in METRIC_KEY]
    state = F.when(F.col("_updated_at").isNull(), "missing").when(F.col("_updated_at") < F.col("updated_at"), "outdated")
    found = primary.join(held, same, "left").withColumn("state", state)
    return found.filter("state is not null").select(*METRIC_COLUMNS, "state", "indexed_count")


def upsert_metrics(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of metric rows into the current table; the later write wins.

    Candidates per key are the existing row and every incoming row. The winner
    has the greatest ``updated_at``, ties to the greater ``event_count``, then
    to the incoming side (then the smaller ``doc_id`` among incoming rows).
    """
    incoming_doc = F.col("doc_id") if "doc_id" in batch.columns else F.lit("")
    existing = current.select(*METRIC_COLUMNS, F.lit(1).alias("_side"), F.lit("").alias("_doc"))
    incoming = batch.select(*METRIC_COLUMNS, F.lit(0).alias("_side"), incoming_doc.alias("_doc"))
    both = existing.unionByName(incoming)
    ranked = both.withColumn("_rank", F.row_number().over(_latest_first(both, F.col("_side").asc(), F.col("_doc").asc())))
    return ranked.filter(F.col("_rank") == 1).select(*METRIC_COLUMNS)


def touched_dates(batch: DataFrame) -> DataFrame:
    """The window dates a batch of metric rows writes to."""
    return batch.select(window_date().alias("window_date")).distinct()


# Rule checks of the stored metrics schema, in report order.
_MEASURE_RULES = {
    "avg_duration_ms": "pageview",
    "purchase_total_usd": "purchase",
    "avg_amount_usd": "purchase",
}
_SEVERITY_COLUMNS = ("severity_info", "severity_warning", "severity_error", "severity_critical")


def conform_metrics(revisions: DataFrame) -> DataFrame:
    """Revisions in the fixed typed schema, with the rules each row breaks.

    ``violations`` lists, in order: ``region_null``, ``window_misaligned``,
    ``measure_on_wrong_type`` and ``severity_over_count``; empty when none fail.
    """
    typed = revisions.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVISION_SCHEMA.fields])
    five_min_us = 5 * 60 * 1_000_000
    start_us = F.unix_micros("window_start")
    misaligned = (F.pmod(start_us, F.lit(five_min_us)) != 0) | (
        F.unix_micros("window_end") != start_us + F.lit(five_min_us)
    )
    et = F.col("event_type")
    wrong = F.lit(False)
    for measure, owner in _MEASURE_RULES.items():
        wrong = wrong | (F.col(measure).isNotNull() & ~F.coalesce(et == owner, F.lit(False)))
    not_error = ~F.coalesce(et == "system_error", F.lit(False))
    for sev in _SEVERITY_COLUMNS:
        wrong = wrong | (not_error & (F.col(sev) != 0))
    severity_sum = sum((F.col(c) for c in _SEVERITY_COLUMNS[1:]), F.col(_SEVERITY_COLUMNS[0]))
    checks = [
        ("region_null", F.col("region").isNull()),
        ("window_misaligned", misaligned),
        ("measure_on_wrong_type", wrong),
        ("severity_over_count", severity_sum > F.col("event_count")),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return typed.withColumn("violations", F.array_compact(flags))


def expire_rows(current: DataFrame, as_of: Instant, ttl: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Current rows whose last write is newer than ``as_of - ttl``.

    Apply to compacted rows: the age is judged after the latest revision is
    chosen, so an older revision of an expired key can never reappear.
    """
    cutoff = to_utc(as_of) - ttl
    return current.filter(F.col("updated_at") > ts_lit(cutoff))


_SEVERITY_COUNTS = ("severity_info", "severity_warning", "severity_error", "severity_critical")


def fold_days(current: DataFrame, daily: DataFrame, cutoff: Column) -> DataFrame:
    """The stored daily rows with the 5-minute rows written up to ``cutoff`` added to them.

    Both carry ``window_date``. Rows written up to a date's ``folded_until`` are in its daily rows already.
    """
    done = daily.groupBy("window_date").agg(F.max("folded_until").alias("_done"))
    expired = current.filter(F.col("updated_at") <= cutoff).join(done, "window_date", "left").filter(F.col("_done").isNull() | (F.col("updated_at") > F.col("_done")))
    weigh = lambda mean: (F.col(mean) * F.col("event_count"), F.when(F.col(mean).isNotNull(), F.col("event_count")).otherwise(0))
    (duration, duration_weight), (amount, amount_weight) = weigh("avg_duration_ms"), weigh("avg_amount_usd")
    rows = expired.select(
        "window_date", "event_type", "region", F.lit(1).cast("long").alias("windows"), "event_count", duration.alias("duration_sum"), duration_weight.alias("duration_weight"),
        "purchase_total_usd", amount.alias("amount_sum"), amount_weight.alias("amount_weight"), *_SEVERITY_COUNTS, cutoff.alias("folded_until"),
    )
    sums = [exact_sum(F.col(f.name)) if f.dataType == DoubleType() else F.sum(f.name) for f in DAILY_SCHEMA.fields[2:-1]]
    return rows.unionByName(daily).groupBy("window_date", "event_type", "region").agg(
        *[total.alias(f.name) for total, f in zip(sums, DAILY_SCHEMA.fields[2:-1], strict=True)], F.max("folded_until").alias("folded_until")
    )


def daily_means(daily: DataFrame) -> DataFrame:
    """Daily metrics with means weighted by event counts; NULL where nothing weighs."""
    mean = lambda name: F.when(F.col(f"{name}_weight") != 0, F.col(f"{name}_sum") / F.col(f"{name}_weight"))
    return daily.select(
        "event_type", "region", "window_date", "windows", "event_count", mean("duration").alias("avg_duration_ms"), "purchase_total_usd", mean("amount").alias("avg_amount_usd"), *_SEVERITY_COUNTS
    )


def segment_report(revisions: DataFrame, as_of: Instant, retention: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """One row per daily segment of the revision log (UTC date of ``updated_at``).

    ``action`` is ``delete`` when ``segment_date + 1 day + retention <= as_of``.
    """
    seg = revisions.groupBy(F.to_date("updated_at").alias("segment_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("updated_at").alias("first_write"),
        F.max("updated_at").alias("last_write"),
    )
    segment_end = F.col("segment_date").cast("timestamp") + F.make_dt_interval(days=F.lit(1))
    expired = segment_end + interval_lit(retention) <= ts_lit(as_of)
    return seg.withColumn("action", F.when(expired, F.lit("delete")).otherwise(F.lit("keep")))


def late_revisions(revisions: DataFrame, delay: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Keys whose last revision came more than ``delay`` after their window closed.

    Revision counts come from a partial (map-side) aggregate and the winning
    revision from the compaction's per-key top-1, which Spark also limits
    before the shuffle; the two one-row-per-key results are joined, so a key
    with very many revisions never lands whole in one task.
    """
    counts = revisions.groupBy(*METRIC_KEY).agg(F.count(F.lit(1)).alias("revisions"))
    latest = compact_metrics(revisions)
    late = latest.filter(F.col("updated_at") > F.col("window_end") + interval_lit(delay))
    joined = late.join(counts, on=[late[c].eqNullSafe(counts[c]) for c in METRIC_KEY])
    lateness = (F.unix_micros(late["updated_at"]) - F.unix_micros(late["window_end"])) / F.lit(1e6)
    return joined.select(
        *[late[c] for c in METRIC_KEY],
        F.col("revisions").cast("long").alias("revisions"),
        late["updated_at"].alias("last_update"),
        lateness.alias("lateness_s"),
        late["event_count"].alias("final_count"),
    )


def missing_windows(current: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Per series (event type, region), windows with no row between its first and last.

    ``current`` holds one row per key, so a row count is the number of distinct
    windows. Computed from min, max and that count: no calendar of windows is
    ever materialised.
    """
    width_us = width_minutes * 60 * 1_000_000
    grouped = current.groupBy("event_type", "region").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("present"),
    )
    span = F.unix_micros("last_window") - F.unix_micros("first_window")
    expected = (F.floor(span / F.lit(width_us)) + 1).cast("long")
    return grouped.select(
        "event_type",
        "region",
        "first_window",
        "last_window",
        F.col("present").cast("long").alias("present"),
        expected.alias("expected"),
        (expected - F.col("present")).alias("missing"),
    )


def revision_overcount(revisions: DataFrame) -> DataFrame:
    """How much summing every revision overstates counts, per type and window date."""
    day = window_date().alias("window_date")
    every = revisions.groupBy("event_type", day).agg(F.sum("event_count").alias("all_revisions"))
    latest = compact_metrics(revisions).groupBy("event_type", day).agg(F.sum("event_count").alias("latest"))
    joined = every.join(latest, on=["event_type", "window_date"], how="full")
    return joined.select(
        "event_type",
        "window_date",
        F.col("all_revisions").cast("long"),
        F.col("latest").cast("long"),
        F.try_divide(F.col("all_revisions").cast("double"), F.col("latest").cast("double")).alias("inflation"),
    )


def metrics_frame(df: DataFrame) -> DataFrame:
    """Select the 13 stored metric columns in schema order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS_SCHEMA.fields])
