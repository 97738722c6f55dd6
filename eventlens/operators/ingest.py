"""From broker messages to validated events, dead letters and message reports.

A message is identified by ``(topic, partition, offset)``; rows sharing that key
are archive copies of one message and count once. Copies are removed after the
decode and any row filter, on the narrow projected rows, so the one shuffle this
needs moves only the columns a query keeps and spreads evenly on the offset.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlens.functions.decode import (
    derived_region,
    event_time,
    is_json_object,
    parse_payload,
    payload_text,
    reject_reason,
    typed_field,
)
from eventlens.model import (
    EVENT_SCHEMA,
    EVENT_TYPES,
    MAX_PAYLOAD_BYTES,
    MESSAGE_KEY,
    PAYLOAD_FIELDS,
    REGIONS,
    SERVICES,
    SEVERITIES,
)

_EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)


def distinct_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per message: archive copies sharing topic, partition and offset collapse.

    Copies are verbatim, so a hash ``distinct`` over the key plus the wanted
    columns is exact and avoids the sort a ``dropDuplicates`` on binary
    columns would need.
    """
    cols = list(columns) if columns is not None else [c for c in messages.columns if c not in MESSAGE_KEY]
    return messages.select(*MESSAGE_KEY, *[c for c in cols if c not in MESSAGE_KEY]).distinct()


def with_parsed_payload(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Adds ``_text`` (UTF-8 value or NULL) and ``_parsed`` (payload struct) once per row.

    ``fields`` limits the parse to the payload fields the caller reads. The
    one-row ``explode`` stops later filters from being pushed below the parse
    and repeating it for every reference.
    """
    df = df.withColumn("_text", payload_text(F.col("value")))
    parsed = parse_payload(F.col("_text"), None if fields is None else tuple(fields))
    return df.select("*", _once(parsed, "_parsed"))


def _once(value: Column, name: str) -> Column:
    """The value behind a one-row ``explode``, which later filters and columns read without computing it again."""
    return F.explode(F.array(value)).alias(name)


# Payload fields every decode reads: validity depends on them.
_ALWAYS = ("event_type", "timestamp")
# Payload fields behind each event column that is not itself a payload field.
_DERIVED_FROM = {"region": ("region", "service"), "payload_region": ("region",)}


def payload_fields_for(columns: Sequence[str] | None) -> tuple[str, ...] | None:
    """The payload fields needed to produce the given event columns (None: all)."""
    if columns is None:
        return None
    needed = list(_ALWAYS)
    for c in columns:
        for f in _DERIVED_FROM.get(c, (c,) if c in PAYLOAD_FIELDS else ()):
            if f not in needed:
                needed.append(f)
    return tuple(needed)


_PAYLOAD_TYPES = {f.name: f.dataType for f in EVENT_SCHEMA.fields} | {"timestamp": StringType()}


def _payload_column(name: str, parsed_fields: tuple[str, ...] | None):
    """A typed payload field, or a typed NULL when the field was not parsed."""
    if parsed_fields is None or name in parsed_fields:
        return typed_field(F.col("_parsed"), name).alias(name)
    return F.lit(None).cast(_PAYLOAD_TYPES[name]).alias(name)


def classify_messages(messages: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Decode every message row and attach its reject reason (NULL when valid).

    ``fields`` limits the payload fields parsed; the others come out NULL. The
    parse and the event time sit behind one-row ``explode``s so the validity filter
    that callers apply cannot be pushed below them and compute them once per
    reference. Copies are not removed here, so callers filter first and remove
    copies from the smaller, narrower result.
    """
    parsed_fields = None if fields is None else tuple(dict.fromkeys((*_ALWAYS, *fields)))
    envelope = messages.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"), "key", "value")
    decoded = with_parsed_payload(envelope, parsed_fields).withColumnRenamed("value", "raw_value")
    out = decoded.select(
        "topic",
        "partition",
        "offset",
        "kafka_ts",
        "key",
        "raw_value",
        is_json_object(F.col("_text"), F.col("_parsed")).alias("_is_object"),
        *[_once(_payload_column(name, parsed_fields), name) if name == "timestamp" else _payload_column(name, parsed_fields) for name in PAYLOAD_FIELDS],
    ).select("*", _once(event_time(F.col("timestamp")), "event_ts"))
    return out.withColumn(
        "reject_reason", reject_reason(F.col("_is_object"), F.col("event_type"), F.col("event_ts"))
    )


def valid_rows(messages: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Valid decoded rows with the derived region; archive copies not yet removed."""
    valid = classify_messages(messages, fields).filter(F.col("reject_reason").isNull())
    valid = valid.withColumn("payload_region", F.col("region"))
    return valid.withColumn("region", derived_region(F.col("event_type"), F.col("region"), F.col("service")))


def decode_events(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid events, one per distinct message, in the fixed events schema.

    Valid means an exact known event type and a parseable event time. ``region``
    is the service for errors and the region otherwise, ``unknown`` when NULL.
    ``columns`` narrows the result before copies are removed, so the shuffle
    that removes them carries only what the caller needs. Copies are verbatim,
    so a hash ``distinct`` over the message key plus those columns keeps exactly
    one row per message.
    """
    wanted = list(columns) if columns is not None else list(_EVENT_COLUMNS)
    keep = list(MESSAGE_KEY) + [c for c in wanted if c not in MESSAGE_KEY]
    return valid_rows(messages, payload_fields_for(columns)).select(*keep).distinct()


def classified_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message, decoded, with its reject reason; raw bytes kept for rejects only.

    Lets one job write both the events table and the dead letters from a
    single parse and a single copy-removing shuffle.
    """
    return _classified_rows(messages).distinct()


#: Shares into which the messages of one date are dealt out.
_SHARES = 16


def filed_messages(messages: DataFrame) -> DataFrame:
    """``classified_messages`` with their ``outcome`` (``event`` or ``dead_letter``) and ``event_date``, gathered by both.

    The date of a dead letter is that of its arrival. Copies of a message have the same date
    and session, so the shuffle that gathers the rows also brings copies together. Sessions
    stay together as well, which leaves later sums by session little to shuffle.
    """
    valid = F.col("reject_reason").isNull()
    day = F.to_date(F.when(valid, F.col("event_ts")).otherwise(F.col("kafka_ts")))
    share = F.pmod(F.when(F.col("session_id").isNotNull(), F.xxhash64("session_id")).otherwise(F.col("offset")), F.lit(_SHARES))
    rows = _classified_rows(messages).withColumn("_place", F.unix_date(day) * _SHARES + share)
    rows = rows.repartition("_place").distinct().drop("_place")
    return rows.withColumns({"outcome": F.when(valid, "event").otherwise("dead_letter"), "event_date": day})


def _classified_rows(messages: DataFrame) -> DataFrame:
    rows = classify_messages(messages).withColumn("payload_region", F.col("region"))
    rows = rows.withColumnRenamed("reject_reason", "_reason").select("*", _once(F.col("_reason"), "reject_reason"))
    rows = rows.withColumn("region", derived_region(F.col("event_type"), F.col("region"), F.col("service")))
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("raw_value")).alias("raw_value")
    return rows.select(*_EVENT_COLUMNS, "reject_reason", raw)


def dead_letters(messages: DataFrame, columns: Sequence[str] = ("kafka_ts", "reject_reason", "raw_value")) -> DataFrame:
    """Messages that fail decoding or validation, with their reason and raw bytes.

    ``columns`` narrows the rows before copies are removed; reports that only
    count reasons leave out the raw bytes and shuffle a few bytes per message.
    """
    rejected = classify_messages(messages, ()).filter(F.col("reject_reason").isNotNull())
    return rejected.select(*MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY]).distinct()


def repair_dead_letters(letters: DataFrame) -> DataFrame:
    """Dead letters decoded again, with event types and times repaired where they can still be read.

    Of a JSON object, the event type loses white space at its ends, gets small letters and
    underscores for hyphens, and a missing event time becomes the arrival time. ``recovered``
    tells whether the type is then a known one. All event columns come with it.
    """
    as_messages = letters.select(*MESSAGE_KEY, F.col("kafka_ts").alias("timestamp"), F.lit(None).cast("binary").alias("key"), F.col("raw_value").alias("value"))
    rows = classify_messages(as_messages)
    trimmed = F.regexp_replace("event_type", r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
    rows = rows.withColumn("event_type", F.translate(trimmed, string.ascii_uppercase + "-", string.ascii_lowercase + "_"))
    rows = rows.withColumn("recovered", F.col("_is_object") & F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)))
    rows = rows.withColumn("event_ts", F.coalesce("event_ts", "kafka_ts"))
    rows = rows.withColumn("region", derived_region(F.col("event_type"), F.col("region"), F.col("service")))
    return rows.select(*_EVENT_COLUMNS, "reject_reason", "raw_value", "recovered")


def names_user(text: Column, user_ids: Sequence[str]) -> Column:
    """True where the text is the id of one of the users, else False; ASCII case doesn't matter."""
    wanted = ["".join(c.lower() if c.isascii() else c for c in u) for u in user_ids]
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase).isin(wanted), F.lit(False))


def concerns_users(messages: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """The decoded messages whose key or payload names one of the users."""
    named = names_user(payload_text(F.col("key")), user_ids) | F.col("_is_object") & names_user(F.col("user_id"), user_ids)
    return classify_messages(messages, ("user_id", "session_id")).filter(F.coalesce(named, F.lit(False)))


def _parsed_objects(messages: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Message rows whose value is one UTF-8 JSON object, with the parsed payload.

    Archive copies are not removed here: callers first reduce each message to
    the few values they need and remove copies on those, so no payload bytes
    cross a shuffle.
    """
    df = with_parsed_payload(messages.select(*MESSAGE_KEY, "timestamp", "value"), fields)
    return df.filter(is_json_object(F.col("_text"), F.col("_parsed")))


# The event contract, one check per rule, in report order. Each entry is
# (rule, event types it applies to or None for every known type).
CONTRACT_RULES = (
    ("event_type_known", None),
    ("timestamp_utc", EVENT_TYPES),
    ("user_id_format", ("pageview", "purchase")),
    ("session_id_format", ("pageview", "purchase")),
    ("page_present", ("pageview",)),
    ("duration_range", ("pageview",)),
    ("item_id_format", ("purchase",)),
    ("amount_range", ("purchase",)),
    ("region_known", ("purchase",)),
    ("service_known", ("system_error",)),
    ("error_code_range", ("system_error",)),
    ("severity_known", ("system_error",)),
)


def _rule_passes(rule: str, p) -> F.Column:
    def ok(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(False))

    if rule == "timestamp_utc":
        ts = p["timestamp"]
        return ok(event_time(ts).isNotNull() & (ts.endswith("Z") | ts.endswith("+00:00")))
    if rule == "user_id_format":
        return ok(p["user_id"].rlike(r"^u-[0-9a-f]{12}\z"))
    if rule == "session_id_format":
        return ok(p["session_id"].rlike(r"^s-[0-9a-f]{12}\z"))
    if rule == "page_present":
        return p["page"].isNotNull()
    if rule == "duration_range":
        return ok(p["duration_ms"].between(0, 300000))
    if rule == "item_id_format":
        return ok(p["item_id"].rlike(r"^item-[0-9]+\z"))
    if rule == "amount_range":
        return ok(p["amount_usd"].between(0.01, 9999.99))
    if rule == "region_known":
        return ok(p["region"].isin(*REGIONS))
    if rule == "service_known":
        return ok(p["service"].isin(*SERVICES))
    if rule == "error_code_range":
        return ok(p["error_code"].between(400, 599))
    if rule == "severity_known":
        return ok(p["severity"].isin(*SEVERITIES))
    raise ValueError(rule)


def contract_violations(messages: DataFrame) -> DataFrame:
    """Failures per rule of the documented event contract; every rule always listed.

    Each message is reduced to its twelve pass/fail flags before archive
    copies are removed, then one global aggregate of conditional counts
    (partial per task, one tiny final merge) is unpivoted into one row per rule.
    """
    objects = _parsed_objects(messages)
    fields = {name: typed_field(F.col("_parsed"), name) for name in PAYLOAD_FIELDS}
    et = fields["event_type"]
    known = F.coalesce(et.isin(*EVENT_TYPES), F.lit(False))
    flags = []
    for rule, applies in CONTRACT_RULES:
        if applies is None:
            failed = ~known
        else:
            failed = known & et.isin(*applies) & ~_rule_passes(rule, fields)
        flags.append(failed.alias(rule))
    per_message = objects.select(*MESSAGE_KEY, *flags).distinct()
    totals = per_message.agg(*[F.count_if(F.col(rule)).alias(rule) for rule, _ in CONTRACT_RULES])
    stacked = ", ".join(f"'{rule}', `{rule}`" for rule, _ in CONTRACT_RULES)
    return totals.selectExpr(f"stack({len(CONTRACT_RULES)}, {stacked}) as (rule, failures)").select(
        "rule", F.col("failures").cast("long")
    )


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Top-level payload fields outside the declared schema, with message counts.

    Only the unknown field names of each message, not its payload, are
    shuffled to remove archive copies.
    """
    objects = _parsed_objects(messages, ())
    keys = objects.select(*MESSAGE_KEY, "timestamp", F.explode(F.array_distinct(F.json_object_keys("_text"))).alias("field"))
    keys = keys.filter(~F.col("field").isin(*PAYLOAD_FIELDS)).distinct()
    return keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def oversized_payloads(messages: DataFrame, limit: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Messages whose payload reaches the one-event size limit."""
    big = with_parsed_payload(messages.filter(F.octet_length("value") >= limit).select(*MESSAGE_KEY, "value"), ("event_type",))
    event_type = F.when(is_json_object(F.col("_text"), F.col("_parsed")), typed_field(F.col("_parsed"), "event_type"))
    return big.select(*MESSAGE_KEY, F.octet_length("value").alias("bytes"), event_type.alias("event_type")).distinct()


def key_routing_violations(messages: DataFrame) -> DataFrame:
    """Valid events whose message key is not the routing key of their type."""
    classified = classify_messages(messages, ("user_id", "service")).filter(F.col("reject_reason").isNull())
    expected = F.when(F.col("event_type") == "system_error", F.col("service")).otherwise(F.col("user_id"))
    df = classified.select(
        *MESSAGE_KEY,
        "event_type",
        F.col("key").cast("string").alias("key"),
        expected.alias("expected_key"),
    )
    return df.filter(~F.col("key").eqNullSafe(F.col("expected_key"))).distinct()


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages with identical key and value at different offsets.

    Payloads are compared through their SHA-256 digest and byte length, so
    the shuffles carry 40 bytes per message instead of the payload; equal
    digests of unequal payloads would need a SHA-256 collision. Two shuffles:
    one to collapse archive copies, one grouping on ``(topic, key, digest)``,
    where map-side partial aggregation keeps a payload repeated very many
    times from landing in one task.
    """
    digested = messages.filter(F.octet_length("value") > 0).select(
        *MESSAGE_KEY, "timestamp", "key", F.sha2(F.col("value"), 256).alias("_digest"), F.octet_length("value").alias("_bytes")
    )
    df = digested.distinct()
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = df.groupBy("topic", "key", "_digest", "_bytes").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("_first"), F.max("timestamp").alias("last_arrival")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "topic",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        F.col("_first.timestamp").alias("first_arrival"),
        "last_arrival",
    )


# Fields each event variant carries when it is published.
VARIANT_FIELDS = {
    "pageview": ("user_id", "session_id", "page", "duration_ms"),
    "purchase": ("user_id", "session_id", "item_id", "amount_usd", "region"),
    "system_error": ("service", "error_code", "message", "severity"),
}


def publish_events(events: DataFrame, payload_region: str = "region") -> DataFrame:
    """Keyed broker messages from decoded events: key is the user, or the service for errors.

    ``events`` must carry the payload's own region in ``payload_region`` (the
    derived region of decoded events is not what the producer sent). NULL
    fields are omitted from the JSON value.
    """
    ts_text = F.concat(F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))
    variants = []
    for event_type, names in VARIANT_FIELDS.items():
        cols = [F.col("event_type"), ts_text.alias("timestamp")]
        for name in names:
            source = payload_region if name == "region" else name
            cols.append(F.col(source).alias(name))
        variants.append((event_type, F.to_json(F.struct(*cols))))
    value = F.when(F.col("event_type") == variants[0][0], variants[0][1])
    for event_type, json in variants[1:]:
        value = value.when(F.col("event_type") == event_type, json)
    key = F.when(F.col("event_type") == "system_error", F.col("service")).otherwise(F.col("user_id"))
    return events.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        key.alias("key"),
        value.alias("value"),
    )
