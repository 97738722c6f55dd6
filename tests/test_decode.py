import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators import ingest
from helpers import event, messages


def _reasons(spark, values):
    m = messages(spark, values)
    dead = {r["offset"]: r["reject_reason"] for r in ingest.dead_letters(m).collect()}
    return [dead.get(i) for i in range(len(values))]


def test_an_event_needs_only_its_type_and_time(spark):
    bare = [b'{"timestamp":"2026-02-28T23:59:59Z","event_type":"%s"}' % t for t in (b"system_error", b"purchase", b"pageview")]
    rows = ingest.decode_events(messages(spark, bare)).select("event_type", "region", "user_id").collect()
    assert sorted(map(tuple, rows)) == [(t, "unknown", None) for t in ("pageview", "purchase", "system_error")]


def test_reject_reasons_in_order(spark):
    # Made-up broken payloads for the test.
    values = [
        b"{bad",
        b"",
        None,
        b"[]",
        b"\xff\xfe{}",
        b'{"timestamp": "2026-06-24T12:00:00Z"}',
        b'{"event_type": null, "timestamp": "2026-06-24T12:00:00Z"}',
        event("PageView"),
        event("pageview "),
        event("refund"),
        event("pageview", ts="junk"),
        event("pageview", ts="2026"),
        event("pageview", ts="12:00:00"),
        event("pageview", ts=None),
    ]
    assert _reasons(spark, values) == [
        "malformed_json", "malformed_json", "malformed_json", "malformed_json", "malformed_json",
        "missing_event_type", "missing_event_type",
        "unknown_event_type", "unknown_event_type", "unknown_event_type",
        "bad_timestamp", "bad_timestamp", "bad_timestamp", "bad_timestamp",
    ]


def test_valid_plus_rejected_equals_distinct_messages(spark, data_dir):
    from eventlens.sources.tables import read_messages

    m = read_messages(spark, f"{data_dir}/sf0.001")
    valid = ingest.decode_events(m).count()
    dead = ingest.dead_letters(m).count()
    assert valid + dead == ingest.distinct_messages(m, []).count()
    both = ingest.decode_events(m, []).join(ingest.dead_letters(m), ["topic", "partition", "offset"])
    assert both.count() == 0


def test_offsets_convert_to_utc(spark):
    m = messages(spark, [event("pageview", ts="2026-06-24T14:00:00+02:00"), event("pageview", ts="2026-06-24T07:00:00-05:00")])
    times = sorted(r["event_ts"] for r in ingest.decode_events(m).collect())
    assert times == [dt.datetime(2026, 6, 24, 12, 0), dt.datetime(2026, 6, 24, 12, 0)]


def test_mistyped_fields_become_null_and_row_is_kept(spark):
    values = [
        event("pageview", duration_ms="z"),
        event("pageview", duration_ms=74865.5),
        event("purchase", amount_usd="811.19"),
        event("system_error", error_code="5xx"),
    ]
    rows = {r["offset"]: r for r in ingest.decode_events(messages(spark, values)).collect()}
    assert len(rows) == 4
    assert rows[0]["duration_ms"] is None and rows[0]["page"] == "/"
    assert rows[1]["duration_ms"] is None
    assert rows[2]["amount_usd"] is None and rows[2]["region"] == "us-east"
    assert rows[3]["error_code"] is None and rows[3]["region"] == "api-gateway"


def test_errors_take_their_service_as_region(spark):
    # Every event carries both fields, so only the rule decides which one counts.
    both = {"region": "Mars", "service": "billing"}
    values = [event(t, **both) for t in ("pageview", "purchase", "system_error")] + [event("purchase", region=None, service="billing")]
    rows = {r["offset"]: r["region"] for r in ingest.decode_events(messages(spark, values)).collect()}
    assert rows == {0: "Mars", 1: "Mars", 2: "billing", 3: "unknown"}


def test_archive_copies_count_once(spark):
    m = messages(spark, [event("pageview")])
    doubled = m.unionByName(m)
    assert ingest.decode_events(doubled).count() == 1
    resent = m.unionByName(m.withColumn("offset", F.col("offset") + 10))
    assert ingest.decode_events(resent).count() == 2


def test_dead_letter_keeps_raw_payload(spark):
    raw = b'{"event_type": "pageview", "tim'
    dead = ingest.dead_letters(messages(spark, [raw])).first()
    assert bytes(dead["raw_value"]) == raw and dead["reject_reason"] == "malformed_json"


def test_publish_round_trip(spark, data_dir):
    from eventlens.model import MESSAGE_SCHEMA
    from eventlens.sources.tables import read_messages

    m = read_messages(spark, f"{data_dir}/sf0.001")
    events = ingest.decode_events(m, [f for f in ingest._EVENT_COLUMNS] + ["payload_region"])
    published = ingest.publish_events(events, payload_region="payload_region")
    again = published.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*[f.name for f in MESSAGE_SCHEMA.fields])
    cols = ["topic", "partition", "offset", "event_ts", "event_type", "user_id", "session_id", "page", "duration_ms",
            "item_id", "amount_usd", "region", "service", "error_code", "message", "severity"]
    # Published values hold only each variant's fields, so a page view's stray
    # region does not survive; compare region where the variant carries it.
    region = F.when(F.col("event_type") == "pageview", F.lit(None)).otherwise(F.col("region")).alias("region")
    cols = [c for c in cols if c != "region"]
    before = events.select(*cols, region)
    after = ingest.decode_events(again, cols + ["region"]).select(*cols, region)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    keys = published.select((F.col("key").eqNullSafe(F.when(F.col("value").contains('"system_error"'), F.get_json_object("value", "$.service")).otherwise(F.get_json_object("value", "$.user_id")))).alias("ok"))
    assert keys.filter(~F.col("ok")).count() == 0
    assert published.filter(F.octet_length("value") < 10).count() == 0


def test_wrong_json_types_become_null(spark):
    # Made-up payloads with values of the wrong JSON type for their field.
    values = [
        b'{"event_type": "pageview", "timestamp": "2026-06-24T12:00:00Z", "user_id": 123, "page": true, "duration_ms": 5000.0}',
        b'{"event_type": "purchase", "timestamp": "2026-06-24T12:00:00Z", "amount_usd": "NaN", "item_id": {"id": 1}, "region": ["us-east"]}',
        b'{"event_type": "system_error", "timestamp": "2026-06-24T12:00:00Z", "error_code": 99999999999, "severity": 3, "service": null}',
        b'{"event_type": "purchase", "timestamp": "2026-06-24T12:00:00Z", "amount_usd": 12, "user_id": "u-1"}',
    ]
    rows = {r["offset"]: r for r in ingest.decode_events(messages(spark, values)).collect()}
    assert len(rows) == 4
    assert (rows[0]["user_id"], rows[0]["page"], rows[0]["duration_ms"]) == (None, None, None)
    assert (rows[1]["amount_usd"], rows[1]["item_id"], rows[1]["region"]) == (None, None, "unknown")
    assert (rows[2]["error_code"], rows[2]["severity"], rows[2]["region"]) == (None, None, "unknown")
    assert (rows[3]["amount_usd"], rows[3]["user_id"]) == (12.0, "u-1")


def test_published_messages_keep_each_key_in_one_file(spark, data_dir):
    from eventlens.plans import jobs

    published = jobs.publish_events_job(spark, f"{data_dir}/sf0.001")
    files = published.select("key", F.input_file_name().alias("file")).distinct()
    per_key = files.groupBy("key").count()
    assert published.count() > 0 and per_key.filter("count > 1").count() == 0


def test_usual_event_times_are_read_as_the_same_moments_in_other_forms(spark):
    from eventlens.functions.decode import event_time

    pairs = [("2026-06-24T12:00:00Z", "2026-06-24 12:00:00Z"), ("2026-06-24T12:00:00.25+05:30", "2026-06-24T12:00:00,250+0530"), ("2026-02-30T12:00:00Z", "2026-02-30 12:00:00Z"), ("2026-06-24T25:00:00Z", "2026-06-24 25:00:00Z")]
    rows = spark.createDataFrame(pairs, "usual string, other string").select(event_time(F.col("usual")).alias("a"), event_time(F.col("other")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
    assert [r["a"] is None for r in rows] == [False, False, True, True]
