"""Schemas, vocabularies and the metric registry shared by every operator."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types the pipeline accepts; matching is exact (case and spaces matter).
EVENT_TYPES = ("pageview", "purchase", "system_error")

# Documented vocabularies of the event contract.
REGIONS = ("us-east", "us-west", "eu-west", "ap-south")
SERVICES = ("api-gateway", "payment-svc", "auth-svc", "search-svc")
SEVERITIES = ("info", "warning", "error", "critical")

# Expected share of each event type in the producer's traffic mix.
EXPECTED_MIX = {"pageview": 0.70, "purchase": 0.20, "system_error": 0.10}

# Reasons a message is sent to the dead-letter table, in the order they are tested.
REJECT_REASONS = ("malformed_json", "missing_event_type", "unknown_event_type", "bad_timestamp")

# Region value used when an event carries none.
UNKNOWN = "unknown"

# Largest payload one event may have, in bytes.
MAX_PAYLOAD_BYTES = 2048

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The JSON payload of one event; every field is optional.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("event_type", StringType()),
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("page", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("item_id", StringType()),
        StructField("amount_usd", DoubleType()),
        StructField("region", StringType()),
        StructField("service", StringType()),
        StructField("error_code", IntegerType()),
        StructField("message", StringType()),
        StructField("severity", StringType()),
    ]
)
PAYLOAD_FIELDS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)

MESSAGE_KEY = ("topic", "partition", "offset")

EVENT_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("event_ts", TimestampType()),
        StructField("event_type", StringType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("page", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("item_id", StringType()),
        StructField("amount_usd", DoubleType()),
        StructField("region", StringType()),
        StructField("service", StringType()),
        StructField("error_code", IntegerType()),
        StructField("message", StringType()),
        StructField("severity", StringType()),
    ]
)

DEAD_LETTER_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("reject_reason", StringType()),
        StructField("raw_value", BinaryType()),
    ]
)

METRIC_KEY = ("event_type", "region", "window_start")

METRICS_SCHEMA = StructType(
    [
        StructField("event_type", StringType()),
        StructField("region", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("event_count", LongType()),
        StructField("avg_duration_ms", DoubleType()),
        StructField("purchase_total_usd", DoubleType()),
        StructField("avg_amount_usd", DoubleType()),
        StructField("severity_info", LongType()),
        StructField("severity_warning", LongType()),
        StructField("severity_error", LongType()),
        StructField("severity_critical", LongType()),
        StructField("updated_at", TimestampType()),
    ]
)
METRIC_COLUMNS = tuple(f.name for f in METRICS_SCHEMA.fields)

REVISION_SCHEMA = StructType([StructField("doc_id", StringType())] + list(METRICS_SCHEMA.fields))

TEXT_INDEX_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("event_ts", TimestampType()),
        StructField("occurrences", LongType()),
    ]
)

SESSION_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("page_count", IntegerType()),
        StructField("purchase_count", IntegerType()),
        StructField("total_duration_ms", LongType()),
        StructField("total_spent_usd", DoubleType()),
        StructField("last_page", StringType()),
    ]
)

DAILY_KPI_SCHEMA = StructType(
    [
        StructField("pageviews", LongType()),
        StructField("purchases", LongType()),
        StructField("errors", LongType()),
        StructField("revenue_usd", DoubleType()),
        StructField("error_rate", DoubleType()),
        StructField("active_users", LongType()),
        StructField("sessions", LongType()),
    ]
)

SERVICE_ERROR_SCHEMA = StructType(
    [
        StructField("service", StringType()),
        StructField("error_code", IntegerType()),
        StructField("errors", LongType()),
        StructField("info", LongType()),
        StructField("warning", LongType()),
        StructField("error", LongType()),
        StructField("critical", LongType()),
    ]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("event_type_counts", MapType(StringType(), LongType())),
        StructField("purchase_total_usd", DoubleType()),
        StructField("error_rate", DoubleType()),
    ]
)

# Rows that a micro-batch wrote to each sink.
AUDIT_SCHEMA = StructType(
    [
        StructField("query", StringType()),
        StructField("sink", StringType()),
        StructField("batch_id", LongType()),
        StructField("rows", LongType()),
        StructField("written_at", TimestampType()),
    ]
)

PROBE_SCHEMA = StructType(
    [
        StructField("probe_id", LongType()),
        StructField("run_id", LongType()),
        StructField("thread_no", IntegerType()),
        StructField("target_table", StringType()),
        StructField("started_at", TimestampType()),
        StructField("rows_written", IntegerType()),
        StructField("failed_rows", IntegerType()),
        StructField("mean_latency_ms", DoubleType()),
    ]
)

# Query parameters accepted by the dashboard queries. Each metric maps to the
# event type it is measured on (None: all types) and how buckets combine it.
METRICS = {
    "event_count": ("sum", None),
    "avg_duration_ms": ("avg", "pageview"),
    "purchase_total_usd": ("sum", "purchase"),
    "avg_amount_usd": ("avg", "purchase"),
}
GRANULARITIES = {"5m": 5, "15m": 15, "1h": 60, "1d": 1440}
DIMENSIONS = ("event_type", "region")
DURATIONS = {"5m": 5, "15m": 15, "1h": 60, "6h": 360, "24h": 1440}

# Daily metric rows as stored: sums and weights, to which later runs can add.
_DAILY_SUMS = ("duration_sum", "purchase_total_usd", "amount_sum")
DAILY_SCHEMA = StructType(
    [StructField("event_type", StringType()), StructField("region", StringType())]
    + [
        StructField(name, DoubleType() if name in _DAILY_SUMS else LongType())
        for name in (
            "windows", "event_count", "duration_sum", "duration_weight", "purchase_total_usd", "amount_sum", "amount_weight",
            "severity_info", "severity_warning", "severity_error", "severity_critical",
        )
    ]
    + [StructField("folded_until", TimestampType())]
)
