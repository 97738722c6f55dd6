"""Runnable jobs: each reads the archived tables under ``root`` and returns its result.

Every job has the signature ``job(spark, root, **parameters) -> DataFrame``.
Parameter defaults are the report settings used for the archived data set
(May 2026 events; metric revisions up to late April 2026). Jobs that write
tables do so in a fresh folder under the shared checkpoint root and return the
table they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType

from eventlens.functions.timeutil import Instant, date_lit, to_utc, ts_lit
from eventlens.model import AUDIT_SCHEMA, DAILY_SCHEMA, DEAD_LETTER_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA, METRIC_KEY, METRICS_SCHEMA, REVISION_SCHEMA, SESSION_SCHEMA, SNAPSHOT_SCHEMA, TEXT_INDEX_SCHEMA
from eventlens.operators import behaviour, ingest, monitoring, query, revisions, segments, snapshot, windows
from eventlens.plans import upkeep
from eventlens.session import new_work_dir
from eventlens.sources import store
from eventlens.sources.stream import archive_stream, stage_replay
from eventlens.sources.tables import read_messages, read_probes, read_revisions, read_snapshots
from eventlens.streaming.ingest import IngestTables, await_all, ingest_report, read_current, read_sessions, run_ingest, start_ingest, start_sessions

log = logging.getLogger(__name__)

# The moment the dashboard reports are run for, on the archived metric revisions.
DASHBOARD_AS_OF = "2026-04-27T19:00:00Z"

_BACKFILL_SCHEMA_FIELDS = ["width_minutes"] + [f.name for f in METRICS_SCHEMA.fields if f.name != "updated_at"]


_WINDOW_INPUT = ["event_type", "region", "event_ts", "duration_ms", "amount_usd", "severity"]
_STORED_EVENTS = StructType([*EVENT_SCHEMA.fields, StructField("event_date", DateType())])


def _events(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    events_path: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Valid events: those of a stored events table when given, else the archive's messages decoded.

    Of a stored table, only the dates from ``start`` to ``end`` are opened.
    """
    if events_path is None:
        return ingest.decode_events(read_messages(spark, root), columns)
    events = store.read_folder(spark, events_path, _STORED_EVENTS)
    if start is not None:
        events = events.filter(F.col("event_date") >= date_lit(start))
    if end is not None:
        events = events.filter(F.col("event_date") <= date_lit(end))
    return events.select(*columns)


def _current(spark: SparkSession, root: str, current_path: str | None = None) -> DataFrame:
    """Current metric rows: a stored current table when given (its ``window_date``
    partitions are pruned by date filters), else the archived log compacted."""
    if current_path is not None:
        return spark.read.parquet(current_path)
    return revisions.compact_metrics(read_revisions(spark, root))


# ---------------------------------------------------------------- ingest


def decode_events_job(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Decode and validate messages; write the events table and the dead letters.

    They go to ``events`` and ``dead_letters`` in the folder ``tables``, or to new
    folders. Event reports read the events table when given its path.
    Returns the events table as written (declared schema, one row per message).
    """
    messages = read_messages(spark, root)
    events = store.new_table(spark, "events", "event_date", EVENT_SCHEMA)
    dead = store.new_table(spark, "dead_letters", "arrival_date", DEAD_LETTER_SCHEMA)
    if tables is not None:
        events, dead = replace(events, path=f"{tables}/events", owned=False), replace(dead, path=f"{tables}/dead_letters", owned=False)
    # One parse and one copy-removing shuffle feed both tables.
    classified = ingest.classified_messages(messages).persist()
    try:
        valid = classified.filter(F.col("reject_reason").isNull()).select(*[f.name for f in EVENT_SCHEMA.fields])
        rejected = classified.filter(F.col("reject_reason").isNotNull()).select(*[f.name for f in DEAD_LETTER_SCHEMA.fields])
        n_events = store.write_partitioned(valid, events, "event_ts")
        n_dead = store.write_partitioned(rejected, dead, "kafka_ts")
        log.info("decoded %d events into %s and %d dead letters into %s", n_events, events.path, n_dead, dead.path)
    finally:
        classified.unpersist()
    return store.read_table(spark, events)


def dead_letters_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages with reason and raw payload (batch form of the dead-letter stream)."""
    return ingest.dead_letters(read_messages(spark, root))


def _load_metrics(
    spark: SparkSession, messages: DataFrame, tables: dict[int, store.Table], start_date: Instant | None = None, end_date: Instant | None = None
) -> None:
    """Compute the window metrics of a range of dates and put them in place of what the tables hold for it.

    One pass over the events serves every width. Other dates stay as they are.
    """
    events = ingest.decode_events(messages, _WINDOW_INPUT)
    day, margin = F.to_date("window_start"), dt.timedelta(minutes=max(tables))
    wanted = F.lit(True)
    if start_date is not None:
        events = events.filter(F.col("event_ts") >= ts_lit(start_date))
        wanted = wanted & (day >= date_lit(start_date))
    if end_date is not None:  # the last window of a day may reach into the next
        events = events.filter(F.col("event_ts") < ts_lit(to_utc(end_date) + dt.timedelta(days=1) + margin))
        wanted = wanted & (day <= date_lit(end_date))
    metrics = windows.window_metrics(events, tuple(tables)).filter(wanted).persist()
    try:
        for width, table in tables.items():
            rows = metrics.filter(F.col("width_minutes") == width).drop("width_minutes")
            loaded = store.write_partitioned(rows, table, "window_start")
            log.info("loaded %d %d-minute metric rows into %s", loaded, width, table.path)
            first = "" if start_date is None else to_utc(start_date).date().isoformat()
            last = "9999-12-31" if end_date is None else to_utc(end_date).date().isoformat()
            if stored := [d for d in store.partition_dates(spark, table) if first <= d <= last]:
                found = {r[0].isoformat() for r in rows.select(day).distinct().collect()}
                store.drop_partitions(spark, table, [d for d in stored if d not in found])
    finally:
        metrics.unpersist()


def _stored_metrics(spark: SparkSession, tables: dict[int, store.Table]) -> DataFrame:
    parts = [store.read_table(spark, t).select(F.lit(w).alias("width_minutes"), *_BACKFILL_SCHEMA_FIELDS[1:]) for w, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _metrics_tables(spark: SparkSession, widths: Sequence[int]) -> dict[int, store.Table]:
    return {w: store.new_table(spark, f"metrics_{w}min", "window_date", METRICS_SCHEMA) for w in widths}


def backfill_metrics_job(spark: SparkSession, root: str, widths: Sequence[int] = (5, 15)) -> DataFrame:
    """Historical window metrics at each width, each width in its own date-partitioned table."""
    tables = _metrics_tables(spark, widths)
    _load_metrics(spark, read_messages(spark, root), tables)
    return _stored_metrics(spark, tables)


def reload_metrics_range_job(
    spark: SparkSession,
    root: str,
    cut: Instant = "2026-05-16T00:00:00Z",
    start_date: Instant = "2026-05-14",
    end_date: Instant = "2026-05-20",
    widths: Sequence[int] = (5, 15),
) -> DataFrame:
    """Metrics loaded from the messages that arrived before ``cut``, then computed anew from all messages for a range of dates."""
    messages, tables = read_messages(spark, root), _metrics_tables(spark, widths)
    _load_metrics(spark, messages.filter(F.col("timestamp") < ts_lit(cut)), tables)
    _load_metrics(spark, messages, tables, start_date, end_date)
    return _stored_metrics(spark, tables)


def metrics_any_window_job(spark: SparkSession, root: str, widths: Sequence[int] = (1, 60)) -> DataFrame:
    """Window metrics at other fixed widths (the documented 1-minute and 1-hour resolutions)."""
    return windows.window_metrics(_events(spark, root, ["event_type", "region", "event_ts", "duration_ms", "amount_usd", "severity"]), widths)


def publish_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events as keyed broker messages, written partitioned by key."""
    events = _events(spark, root, [f.name for f in EVENT_SCHEMA.fields] + ["payload_region"])
    published = ingest.publish_events(events, payload_region="payload_region")
    path = new_work_dir(spark, "published")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    published.repartition(partitions, "key").write.parquet(path)
    return spark.read.parquet(path)


def contract_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Failures per rule of the documented event contract, over distinct JSON-object messages."""
    return ingest.contract_violations(read_messages(spark, root))


def unknown_fields_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields outside the declared schema, with message counts and first and last arrival."""
    return ingest.unknown_fields(read_messages(spark, root))


def oversized_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload reaches the 2,048-byte limit for one event."""
    return ingest.oversized_payloads(read_messages(spark, root))


def key_routing_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid events whose message key is not their routing key (user, or service for errors)."""
    return ingest.key_routing_violations(read_messages(spark, root))


def duplicate_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once: identical key and payload at different offsets."""
    return ingest.duplicate_messages(read_messages(spark, root))


# ---------------------------------------------------------------- behaviour




def user_sessions_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """The per-user session table; each session lies in the file that the hash of its key names, in order of user and session."""
    sessions = behaviour.user_sessions(_events(spark, root, ["event_type", "event_ts", "user_id", "session_id", "page", "duration_ms", "amount_usd"], events_path))
    path = new_work_dir(spark, "user_sessions")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sessions.repartition(partitions, "user_id", "session_id").sortWithinPartitions("user_id", "session_id").write.parquet(path)
    return spark.read.schema(SESSION_SCHEMA).parquet(path)


def session_length_report_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Distribution of session lengths, with mean pages and purchases per band."""
    events = _events(spark, root, ["event_type", "event_ts", "user_id", "session_id", "page", "duration_ms", "amount_usd"], events_path)
    return behaviour.session_length_report(behaviour.user_sessions(events))


def user_drilldown_job(spark: SparkSession, root: str, user_id: str | None = None, events_path: str | None = None) -> DataFrame:
    """All sessions of one user; by default the user with the most valid events."""
    events = _events(spark, root, ["event_type", "event_ts", "user_id", "session_id", "page", "duration_ms", "amount_usd"], events_path)
    if user_id is None:
        busiest = (
            events.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .count()
            .orderBy(F.col("count").desc(), F.col("user_id").asc())
            .first()
        )
        user_id = busiest["user_id"] if busiest else ""
    return behaviour.user_drilldown(behaviour.user_sessions(events.filter(F.col("user_id") == user_id)), user_id)


def conversion_funnel_job(
    spark: SparkSession,
    root: str,
    steps: Sequence[str] = ("pageview", "purchase"),
    start: Instant | None = None,
    end: Instant | None = None,
    events_path: str | None = None,
) -> DataFrame:
    """Users reaching each ordered funnel step and the step-to-step conversion rate."""
    return behaviour.conversion_funnel(_events(spark, root, ["user_id", "event_type", "event_ts"], events_path, start, end), steps, start, end)


def top_pages_job(
    spark: SparkSession, root: str, n: int = 10, start: Instant | None = None, end: Instant | None = None, events_path: str | None = None
) -> DataFrame:
    """Most viewed pages with their mean view duration."""
    events = _events(spark, root, ["event_type", "event_ts", "page", "duration_ms"], events_path, start, end)
    return behaviour.top_pages(events, start, end, n)


def top_items_job(
    spark: SparkSession, root: str, n: int = 10, start: Instant | None = None, end: Instant | None = None, events_path: str | None = None
) -> DataFrame:
    """Best-selling items by revenue, with purchase counts."""
    events = _events(spark, root, ["event_type", "event_ts", "item_id", "amount_usd"], events_path, start, end)
    return behaviour.top_items(events, start, end, n)


def search_events_job(
    spark: SparkSession,
    root: str,
    query_text: str = "upstream",
    n: int = 50,
    event_type: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    events_path: str | None = None,
) -> DataFrame:
    """Events whose message or page holds every query term, newest first."""
    events = _events(spark, root, ["topic", "partition", "offset", "event_ts", "event_type", "page", "message"], events_path, start, end)
    return behaviour.search_events(events, query_text, n, event_type, start, end)


def event_text_index_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Full-text index of the events, stored in one segment per event date."""
    events = _events(spark, root, ["event_ts", "message", "page"] if events_path is None else ["topic", "partition", "offset", "event_ts", "message", "page"], events_path)
    table = store.new_table(spark, "text_index", "event_date", TEXT_INDEX_SCHEMA)
    store.write_partitioned(behaviour.event_text_index(events), table, "event_ts", order="term")
    return store.read_table(spark, table, with_partition=True).select("event_date", *TEXT_INDEX_SCHEMA.names)


def _searchable(spark: SparkSession, root: str, events_path: str | None, index_path: str | None) -> tuple[str, store.Table]:
    """Stored events and their text index, made first unless given."""
    if events_path is None:
        folder = new_work_dir(spark, "searched")
        decode_events_job(spark, root, tables=folder)
        events_path = f"{folder}/events"
    index = store.Table(index_path or new_work_dir(spark, "text_index"), "event_date", TEXT_INDEX_SCHEMA)
    if index_path is None:
        events = _events(spark, root, ["topic", "partition", "offset", "event_ts", "message", "page"], events_path)
        store.write_partitioned(behaviour.event_text_index(events), index, "event_ts", order="term")
    return events_path, index


def search_facets_job(
    spark: SparkSession,
    root: str,
    query_text: str = "upstream",
    event_type: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    events_path: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """All matches of a text search, looked up in the stored text index, broken down as filters beside the results."""
    events_path, index = _searchable(spark, root, events_path, index_path)
    hits = behaviour.indexed_matches(store.read_table(spark, index, with_partition=True), query_text, start, end)
    events = store.read_folder(spark, events_path, _STORED_EVENTS)
    if event_type:
        events = events.filter(F.col("event_type") == event_type)
    return behaviour.search_facets(events.join(hits, hits.columns, "left_semi"))


def search_by_index_job(
    spark: SparkSession,
    root: str,
    query_text: str = "upstream",
    n: int = 50,
    event_type: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    events_path: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """The same search through stored events and their text index, which are made first unless given.

    Dates are looked up from the newest back, twice as many each time, until ``n`` events
    are found. Only dates with matches are then opened in the events table.
    """
    events_path, index = _searchable(spark, root, events_path, index_path)
    dates = [dt.date.fromisoformat(d) for d in reversed(store.partition_dates(spark, index))]
    dates = [d for d in dates if (start is None or d >= to_utc(start).date()) and (end is None or d <= to_utc(end).date())]
    key, columns = ["topic", "partition", "offset", "event_ts"], ["topic", "partition", "offset", "event_ts", "event_type", "page", "message"]
    order = [F.desc("event_ts"), "topic", "partition", "offset"]
    found, step = [], 1
    while dates and len(found) < n:
        looked_up, dates, step = dates[:step], dates[step:], 2 * step
        hits = behaviour.indexed_matches(store.read_table(spark, index, looked_up, with_partition=True), query_text, start, end)
        if event_type is None:  # else the type, which the index lacks, may still rule some out
            hits = hits.orderBy(*order).limit(n - len(found))
        hits = hits.persist()
        try:
            if days := [r[0] for r in hits.select("event_date").distinct().collect()]:
                stored = store.read_folder(spark, events_path, _STORED_EVENTS).filter(F.col("event_date").isin(days))
                rows = stored.filter(F.col("event_type") == event_type) if event_type else stored
                found += rows.join(hits.select(*key), key, "left_semi").select(*columns).orderBy(*order).limit(n - len(found)).collect()
        finally:
            hits.unpersist()
    return spark.createDataFrame(found, StructType([EVENT_SCHEMA[c] for c in columns]))


def reconstruct_sessions_job(spark: SparkSession, root: str, gap_minutes: float = 30, events_path: str | None = None) -> DataFrame:
    """Visits of each user, told apart by ``gap_minutes`` without activity instead of by session id."""
    events = _events(spark, root, ["event_type", "event_ts", "user_id", "session_id", "page", "amount_usd"], events_path)
    return behaviour.user_visits(events, dt.timedelta(minutes=gap_minutes))


def user_summary_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Per-user profile: first and last seen, events by type, sessions and spend."""
    return behaviour.user_summary(_events(spark, root, ["event_type", "event_ts", "user_id", "session_id", "amount_usd"], events_path))


def daily_kpis_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Daily report: events per type, revenue, error rate, active users and sessions."""
    return behaviour.daily_kpis(_events(spark, root, ["event_type", "event_ts", "user_id", "session_id", "amount_usd"], events_path))


def automated_traffic_job(spark: SparkSession, root: str, min_views: int = 20, limit_ms: int = 1000, events_path: str | None = None) -> DataFrame:
    """Daily figures without automated accounts, which are listed in a table of their own first."""
    events = _events(spark, root, ["event_type", "event_ts", "user_id", "duration_ms", "amount_usd"], events_path)
    path = new_work_dir(spark, "automated_traffic")
    behaviour.daily_user_activity(events, limit_ms).write.parquet(f"{path}/activity")
    activity = spark.read.parquet(f"{path}/activity")
    behaviour.automated_users(activity, min_views, limit_ms).write.parquet(f"{path}/automated_users")
    return behaviour.daily_people_kpis(activity, spark.read.parquet(f"{path}/automated_users"))


def cohort_retention_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week, and what they spend."""
    return behaviour.cohort_retention(_events(spark, root, ["event_type", "event_ts", "user_id", "amount_usd"], events_path))


def service_error_summary_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Errors per service, day and error code, split by severity."""
    return behaviour.service_error_summary(_events(spark, root, ["event_type", "event_ts", "region", "error_code", "severity"], events_path))


def error_rate_series_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Error rate per 5-minute window from events, with its gauge band."""
    return behaviour.error_rate_series(_events(spark, root, ["event_type", "event_ts"], events_path))


def top_error_messages_job(spark: SparkSession, root: str, n: int = 5, events_path: str | None = None) -> DataFrame:
    """The most frequent error messages per service."""
    return behaviour.top_error_messages(_events(spark, root, ["event_type", "event_ts", "region", "message"], events_path), n=n)


# ---------------------------------------------------------------- upkeep of stored tables


def refresh_reports_job(spark: SparkSession, root: str, cut: Instant | None = "2026-05-20T00:00:00Z", tables: str | None = None) -> DataFrame:
    """The stored daily report after a nightly run that adds newly arrived messages to stored events and reports.

    ``tables`` is the folder of an earlier run, which only gets what it lacks. In a new one,
    the messages that arrived before ``cut`` are stored first, as by the run of the day before.
    """
    messages = read_messages(spark, root)
    stored = upkeep.ReportTables(tables or new_work_dir(spark, "reports"))
    if tables is None and cut is not None:
        upkeep.refresh_reports(spark, stored, messages.filter(F.col("timestamp") < ts_lit(cut)))
    return upkeep.refresh_reports(spark, stored, messages)


def _stored_tables(spark: SparkSession, root: str, tables: str | None) -> upkeep.ReportTables:
    """The tables of an earlier run, or new ones filled from the archive."""
    stored = upkeep.ReportTables(tables or new_work_dir(spark, "reports"))
    if tables is None:
        upkeep.refresh_reports(spark, stored, read_messages(spark, root))
    return stored


def reprocess_dead_letters_job(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Replay the dead letters: event types and times that can still be read are repaired and the events stored."""
    stored = _stored_tables(spark, root, tables)
    if tables is None:
        events = upkeep.read_events(spark, stored)
        for width in (5, 15):
            store.write_partitioned(windows.metrics_rows(events, width), stored.metrics(width), "window_start")
    return upkeep.reprocess_dead_letters(spark, stored)


def erase_users_job(spark: SparkSession, root: str, user_ids: Sequence[str] | None = None, tables: str | None = None) -> DataFrame:
    """Erase users from the message archive and the tables made of it; by default the user with the most messages."""
    stored = _stored_tables(spark, root, tables)
    if tables is None:
        store.write_partitioned(read_messages(spark, root), stored.archive, "timestamp")
    if user_ids is None:
        busiest = upkeep.read_events(spark, stored).filter("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
        user_ids = [busiest.user_id] if busiest else []
    return upkeep.erase_users(spark, stored, list(user_ids))


# ---------------------------------------------------------------- monitoring


def ingest_throughput_job(spark: SparkSession, root: str, interval_s: int = 10) -> DataFrame:
    """Messages and kilobytes per second per interval of arrival time."""
    return monitoring.ingest_throughput(read_messages(spark, root), interval_s)


def error_bursts_job(spark: SparkSession, root: str, min_errors: int = 5, events_path: str | None = None) -> DataFrame:
    """Minutes in which one service logged at least ``min_errors`` errors."""
    return monitoring.error_bursts(_events(spark, root, ["event_type", "event_ts", "region", "severity"], events_path), min_errors)


def traffic_anomalies_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Hours in which an event type's volume departs from the same hour of the seven days before."""
    return monitoring.traffic_anomalies(_events(spark, root, ["event_type", "event_ts"], events_path))


def event_mix_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """Share of each event type among valid events against the expected mix."""
    return monitoring.event_mix(_events(spark, root, ["event_type"], events_path))


def hot_keys_job(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Message keys carrying the most traffic, exposing partition skew."""
    return monitoring.hot_keys(read_messages(spark, root), n)


def late_arrival_report_job(spark: SparkSession, root: str, events_path: str | None = None) -> DataFrame:
    """How late events arrive after their event time, in fixed bands."""
    return monitoring.late_arrival_report(_events(spark, root, ["kafka_ts", "event_ts"], events_path))


def reject_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per arrival date and reason, with their share of the day."""
    messages = read_messages(spark, root)
    return monitoring.reject_summary(ingest.dead_letters(messages, ["kafka_ts", "reject_reason"]), messages)


def latency_percentiles_job(spark: SparkSession, root: str, limit_ms: float = 50.0) -> DataFrame:
    """Exact p50, p95 and p99 of write latency per load run, with pass or fail on p99."""
    return monitoring.latency_percentiles(read_probes(spark, root), limit_ms)


def latency_percentiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per target table, for very large probe sets."""
    return monitoring.latency_percentiles_approx(read_probes(spark, root))


def write_throughput_job(spark: SparkSession, root: str, target: float = 10_000.0) -> DataFrame:
    """Rows written per second of each load run beside the target rate."""
    return monitoring.write_throughput(read_probes(spark, root), target)


def write_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed writes per load run and target table."""
    return monitoring.write_failures(read_probes(spark, root))


# ---------------------------------------------------------------- stored metrics


def compact_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Compact the revision log into the current table, written by window date to a new folder."""
    current = store.new_table(spark, "metrics_current", "window_date", METRICS_SCHEMA)
    store.write_partitioned(_current(spark, root), current, "window_start")
    return store.read_table(spark, current)


def upsert_metrics_job(spark: SparkSession, root: str, cut: Instant = "2026-02-01T00:00:00Z") -> DataFrame:
    """Merge the revisions written from ``cut`` on into the table compacted from those before.

    Only the window dates the batch touches are rewritten; the merge result is
    staged before it replaces those dates, so no query overwrites what it reads.
    """
    revision_log = read_revisions(spark, root)
    before = revision_log.filter(F.col("updated_at") < ts_lit(cut))
    batch = revision_log.filter(F.col("updated_at") >= ts_lit(cut))
    table = store.new_table(spark, "metrics_current", "window_date", METRICS_SCHEMA)
    store.write_partitioned(revisions.compact_metrics(before), table, "window_start")
    merge_into(spark, table, batch)
    return store.read_table(spark, table)


def merge_into(spark: SparkSession, table: store.Table, batch: DataFrame) -> int:
    """Upsert a batch of metric rows into a date-partitioned current table.

    Reads only the dates the batch touches, merges, stages the result, then
    replaces exactly those dates; returns the rows these hold then. Retrying with the same batch is idempotent
    because the merge keeps the latest write per key.
    """
    store.finish_swaps(spark, table.path)
    dates = [r[0] for r in revisions.touched_dates(batch).collect()]
    merged = revisions.upsert_metrics(store.read_table(spark, table, dates), batch)
    store.replace_dates(merged.withColumn(table.partition_col, F.to_date("window_start")), table, dates)
    return store.read_table(spark, table, dates).count()


def conform_metrics_job(spark: SparkSession, root: str, table_name: str | None = None) -> DataFrame:
    """Revisions in the fixed schema with rule checks; the target table is created only if absent.

    Without a name each run has a table of its own.
    """
    table_name = table_name or f"metric_revisions_{uuid.uuid4().hex[:12]}"
    location = new_work_dir(spark, "conformed")
    schema = StructType(list(REVISION_SCHEMA.fields) + [StructField("violations", ArrayType(StringType()))])
    store.create_table_if_absent(spark, table_name, schema, location)
    conformed = revisions.conform_metrics(read_revisions(spark, root))
    conformed.write.insertInto(table_name, overwrite=True)
    return spark.table(table_name)


def expire_rows_job(spark: SparkSession, root: str, as_of: Instant = "2026-04-15T00:00:00Z", ttl_days: int = 90) -> DataFrame:
    """Apply the time to live by rewriting the current table without expired rows."""
    kept = revisions.expire_rows(_current(spark, root), as_of, dt.timedelta(days=ttl_days))
    table = store.new_table(spark, "metrics_current", "window_date", METRICS_SCHEMA)
    store.write_partitioned(kept, table, "window_start")
    return store.read_table(spark, table)


def downsample_metrics_job(spark: SparkSession, root: str, as_of: Instant = "2026-04-15T00:00:00Z", ttl_days: int = 90, tables: str | None = None) -> DataFrame:
    """Fold 5-minute rows past their time to live into daily rows that stay, and take them out of the 5-minute table.

    The tables lie in ``metrics_current`` and ``metrics_daily`` of the folder ``tables``; the
    first is filled from the revision log if it is not there yet. A run that ends between
    the two steps is finished by the next one, which counts no row twice.
    """
    folder, cutoff = tables or new_work_dir(spark, "downsampled"), ts_lit(to_utc(as_of) - dt.timedelta(days=ttl_days))
    current = store.Table(f"{folder}/metrics_current", "window_date", METRICS_SCHEMA)
    daily = store.Table(f"{folder}/metrics_daily", "window_date", DAILY_SCHEMA)
    if not store.partition_dates(spark, current):
        store.write_partitioned(_current(spark, root), current, "window_start")
    for table in (daily, current):
        store.finish_swaps(spark, table.path)
    rows = store.read_table(spark, current, with_partition=True)
    dates = [r[0] for r in rows.filter(F.col("updated_at") <= cutoff).select("window_date").distinct().collect()]
    if dates:
        rows = store.read_table(spark, current, dates, with_partition=True)
        store.replace_dates(revisions.fold_days(rows, store.read_table(spark, daily, dates, with_partition=True), cutoff), daily, dates)
        store.replace_dates(rows.filter(F.col("updated_at") > cutoff), current, dates)
    return revisions.daily_means(store.read_table(spark, daily, with_partition=True))


def rollover_retention_job(spark: SparkSession, root: str, as_of: Instant = "2026-04-15T00:00:00Z", retention_days: int = 90) -> DataFrame:
    """Store the revision revision_log in daily segments, report them, delete expired segments.

    Segments are partitions by the UTC date of ``updated_at``; kept segments
    are never rewritten.
    """
    revision_log = read_revisions(spark, root)
    table = store.new_table(spark, "revision_log", "segment_date", REVISION_SCHEMA)
    store.write_partitioned(revision_log, table, "updated_at")
    report = revisions.segment_report(revision_log, as_of, dt.timedelta(days=retention_days))
    expired = [r["segment_date"].isoformat() for r in report.filter(F.col("action") == "delete").select("segment_date").collect()]
    store.drop_partitions(spark, table, expired)
    return report


def archive_segments_job(
    spark: SparkSession, root: str, as_of: Instant = "2026-08-10T00:00:00Z", max_bytes: int = 50_000, retention_days: int = 90, archive: str | None = None
) -> DataFrame:
    """Store the raw messages in segments that close daily or at a size, report them, and delete whole segments that are too old.

    In the folder ``archive`` of an earlier run, only segments that hold another number of
    messages than before are written.
    """
    segmented = segments.with_segments(read_messages(spark, root), max_bytes)
    path = new_work_dir(spark, "segments")
    report = segments.archive_report(segmented, as_of, dt.timedelta(days=retention_days))
    report.write.parquet(f"{path}/report")
    report = spark.read.schema(report.schema).parquet(f"{path}/report")
    parts = ["segment_date", "segment_no"]
    archive = archive or f"{path}/archive"
    held = store.read_folder(spark, archive, StructType([*MESSAGE_SCHEMA.fields, StructField(parts[0], DateType()), StructField(parts[1], LongType())]))
    same = held.groupBy(*parts).agg(F.count("*").alias("messages"))
    changed = report.filter("action = 'keep'").join(same, [*parts, "messages"], "left_anti").select(*parts)
    store.write_dates(store.gathered(segmented.join(changed, parts, "left_semi").select(*MESSAGE_SCHEMA.names, *parts), parts), archive, parts)
    return report


def repair_index_job(
    spark: SparkSession, root: str, down_from: Instant = "2026-04-27T18:36:00Z", down_to: Instant = "2026-04-27T19:00:00Z"
) -> DataFrame:
    """Rows that a second metrics store missed while its writes failed, written to it again from the primary table.

    The list is stored before the repair, since it can't be told afterwards.
    """
    revision_log = read_revisions(spark, root)
    missed = (F.col("updated_at") >= ts_lit(down_from)) & (F.col("updated_at") < ts_lit(down_to))
    primary, index = (store.new_table(spark, name, "window_date", METRICS_SCHEMA) for name in ("metrics_current", "metrics_index"))
    store.write_partitioned(revisions.compact_metrics(revision_log), primary, "window_start")
    store.write_partitioned(revisions.compact_metrics(revision_log.filter(~missed)), index, "window_start")
    stale = revisions.stale_rows(store.read_table(spark, primary), store.read_table(spark, index))
    path = new_work_dir(spark, "index_repairs")
    stale.write.parquet(path)
    found = spark.read.schema(stale.schema).parquet(path)
    merge_into(spark, index, found.select(*[f.name for f in METRICS_SCHEMA.fields]))
    return found.select(*METRIC_KEY, "state", "event_count", "indexed_count", "updated_at")


def late_revisions_job(spark: SparkSession, root: str, delay_minutes: int = 10) -> DataFrame:
    """Metric keys revised long after their window closed."""
    return revisions.late_revisions(read_revisions(spark, root), dt.timedelta(minutes=delay_minutes))


def missing_windows_job(spark: SparkSession, root: str, current_path: str | None = None) -> DataFrame:
    """Per metric series, the 5-minute windows with no stored row."""
    return revisions.missing_windows(_current(spark, root, current_path))


def revision_overcount_job(spark: SparkSession, root: str) -> DataFrame:
    """How much summing every revision overstates counts, per type and day."""
    return revisions.revision_overcount(read_revisions(spark, root))


def metrics_timeseries_job(
    spark: SparkSession,
    root: str,
    metric: str = "event_count",
    granularity: str = "1h",
    event_type: str | None = "pageview",
    region: str | None = None,
    end: Instant | None = DASHBOARD_AS_OF,
    hours: int = 24,
    start: Instant | None = None,
    current_path: str | None = None,
) -> DataFrame:
    """Dashboard time series of one metric, re-bucketed over a range: from ``start``, or ``hours`` before the end."""
    if start is None and end is not None:
        start = to_utc(end) - dt.timedelta(hours=hours)
    return query.metrics_timeseries(_current(spark, root, current_path), metric, granularity, start, end, event_type, region)


def metrics_timeseries_weighted_job(
    spark: SparkSession,
    root: str,
    metric: str = "avg_duration_ms",
    granularity: str = "1h",
    event_type: str | None = None,
    region: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    current_path: str | None = None,
) -> DataFrame:
    """Time series of a mean metric weighted by event counts."""
    return query.metrics_timeseries_weighted(_current(spark, root, current_path), metric, granularity, start, end, event_type, region)


def metrics_top_n_job(
    spark: SparkSession,
    root: str,
    metric: str = "event_count",
    dimension: str = "region",
    limit: int = 10,
    duration: str = "24h",
    as_of: Instant = DASHBOARD_AS_OF,
    current_path: str | None = None,
) -> DataFrame:
    """Regions or event types ranked by a metric over a trailing lookback."""
    return query.metrics_top_n(_current(spark, root, current_path), metric, dimension, limit, duration, as_of)


def metrics_lookup_job(
    spark: SparkSession,
    root: str,
    event_type: str = "purchase",
    region: str = "us-east",
    start: Instant | None = None,
    end: Instant | None = None,
    current_path: str | None = None,
) -> DataFrame:
    """Stored current rows of one event type and region, without re-aggregation."""
    rows = query.metrics_lookup(_current(spark, root, current_path), event_type, region, start, end)
    return rows.select(*[f.name for f in METRICS_SCHEMA.fields])


def current_stats_job(spark: SparkSession, root: str, as_of: Instant = "2026-04-27T18:40:00Z", current_path: str | None = None) -> DataFrame:
    """Per event type, total count and latest rows over the 10 minutes before ``as_of``."""
    return snapshot.current_stats(_current(spark, root, current_path), as_of)


def live_snapshot_job(spark: SparkSession, root: str, as_of: Instant = "2026-04-27T18:40:00Z", current_path: str | None = None) -> DataFrame:
    """The live KPI snapshot at a moment, from current metrics."""
    return snapshot.live_snapshot(snapshot.current_stats(_current(spark, root, current_path), as_of), as_of)


def live_snapshot_from_events_job(spark: SparkSession, root: str, as_of: Instant = "2026-05-20T12:00:00Z") -> DataFrame:
    """The snapshot as the dashboard would have shown it at ``as_of``, from raw messages."""
    arrived = read_messages(spark, root).filter(F.col("timestamp") <= ts_lit(as_of))
    events = ingest.decode_events(arrived, ["event_type", "region", "event_ts", "duration_ms", "amount_usd", "severity"])
    metrics = windows.metrics_rows(events, 5, updated_at=ts_lit(as_of))
    return snapshot.live_snapshot(snapshot.current_stats(metrics, as_of), as_of)


def snapshot_series_job(spark: SparkSession, root: str, current_path: str | None = None) -> DataFrame:
    """Trailing 10-minute KPIs at every 5-minute tick of the stored history."""
    return snapshot.snapshot_series(_current(spark, root, current_path))


# ---------------------------------------------------------------- live feed


def live_point_job(spark: SparkSession, root: str) -> DataFrame:
    """Each pushed KPI snapshot as a chart point."""
    return snapshot.live_point(read_snapshots(spark, root))


def live_history_job(spark: SparkSession, root: str, n: int = 60, as_of: Instant | None = None) -> DataFrame:
    """The last 60 chart points per API node, oldest first."""
    return snapshot.live_history(snapshot.live_point(read_snapshots(spark, root)), n, as_of)


def error_rate_band_job(spark: SparkSession, root: str) -> DataFrame:
    """Gauge value and health band of each snapshot's error rate."""
    return snapshot.error_rate_band(read_snapshots(spark, root))


def live_push_gaps_job(spark: SparkSession, root: str, limit_s: float = 1.5) -> DataFrame:
    """Pauses in each API node's live feed longer than the push limit."""
    return snapshot.live_push_gaps(read_snapshots(spark, root), limit_s)


# ---------------------------------------------------------------- streaming replays


def _replay(spark: SparkSession, root: str, name: str, batches: int, copies: bool = False) -> tuple[DataFrame, str]:
    """Stage the archived messages in arrival order, by default without copies, and open them as a stream of about ``batches`` triggers.

    Files hold about a quarter of a million messages, so each trigger has tasks in proportion to the archive.
    """
    work = new_work_dir(spark, name)
    messages = read_messages(spark, root)
    each = max(1, math.ceil(messages.count() / batches / 250_000))
    stage_replay(messages, f"{work}/replay", batches * each, copies)
    return archive_stream(spark, f"{work}/replay", files_per_trigger=each), work


def stream_event_metrics_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Replay the archive through the streaming ingest job; return the 5-minute table."""
    stream, work = _replay(spark, root, "stream_metrics", batches)
    tables = IngestTables(f"{work}/out")
    await_all(start_ingest(stream, tables, available_now=True))
    return read_current(spark, tables, 5)


def stream_event_metrics_15min_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Replay the archive through the streaming ingest job; return the 15-minute table."""
    stream, work = _replay(spark, root, "stream_metrics_15", batches)
    tables = IngestTables(f"{work}/out")
    await_all(start_ingest(stream, tables, available_now=True))
    return read_current(spark, tables, 15)


def live_ingest_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Run the live ingest over the archive; report rows per output and the messages they account for."""
    stream, work = _replay(spark, root, "live_ingest", batches, copies=True)
    tables = IngestTables(f"{work}/out")
    run_ingest(stream, tables, available_now=True, copies=True)
    return ingest_report(spark, tables)


def metrics_lookup_15min_job(
    spark: SparkSession,
    root: str,
    event_type: str = "purchase",
    region: str = "us-east",
    start: Instant | None = None,
    end: Instant | None = None,
    tables: str | None = None,
) -> DataFrame:
    """Stored 15-minute rows of one event type and region, from the ingest job's folder ``tables``.

    Without that folder, the archive is ingested first.
    """
    if tables is None:
        stream, work = _replay(spark, root, "lookup_15min", 4)
        tables = f"{work}/out"
        run_ingest(stream, IngestTables(tables, widths=(15,)), available_now=True)
    stored = store.read_table(spark, IngestTables(tables).current[15], with_partition=True)
    return query.metrics_lookup(stored, event_type, region, start, end).select(*[f.name for f in METRICS_SCHEMA.fields])


def stream_metrics_watermark_job(spark: SparkSession, root: str, batches: int = 4, watermark: str = "10 minutes") -> DataFrame:
    """The streaming metrics with an event-time watermark: late events dropped, state evicted."""
    stream, work = _replay(spark, root, "stream_watermark", batches)
    tables = IngestTables(f"{work}/out", widths=(5,))
    await_all(start_ingest(stream, tables, available_now=True, watermark=watermark))
    return read_current(spark, tables, 5)


def dead_letter_stream_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Replay the archive through the dead-letter stream; return the dead-letter table."""
    stream, work = _replay(spark, root, "dead_letters", batches)
    tables = IngestTables(f"{work}/out", widths=())
    await_all(start_ingest(stream, tables, available_now=True))
    return store.read_folder(spark, tables.dead_letters, DEAD_LETTER_SCHEMA)


def stream_snapshots_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Replay with a KPI snapshot appended after each micro-batch (clocked by event time)."""
    stream, work = _replay(spark, root, "stream_snapshots", batches)
    tables = IngestTables(f"{work}/out", widths=(5,))
    await_all(start_ingest(stream, tables, available_now=True, kpi_snapshots=True, snapshot_clock="event"))
    return store.read_folder(spark, tables.snapshots, StructType([*SNAPSHOT_SCHEMA.fields, StructField("batch_id", IntegerType())]))


def batch_audit_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Rows written per sink and micro-batch by a replay of the ingest job (empty batches skipped)."""
    stream, work = _replay(spark, root, "batch_audit", batches)
    tables = IngestTables(f"{work}/out")
    await_all(start_ingest(stream, tables, available_now=True))
    return store.read_folder(spark, tables.audit, AUDIT_SCHEMA).select(*AUDIT_SCHEMA.names)


def stream_user_sessions_job(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Replay the archive through the streaming session job; return the session table."""
    stream, work = _replay(spark, root, "stream_sessions", batches)
    tables = IngestTables(f"{work}/out", widths=())
    await_all([start_sessions(stream, tables, available_now=True)])
    return read_sessions(spark, tables)
