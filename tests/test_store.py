"""Table maintenance: partition replacement, retention, idempotent creation, sink failures."""

import os

from pyspark.sql import functions as F

from eventlens.model import METRICS_SCHEMA, REVISION_SCHEMA
from eventlens.operators import revisions
from eventlens.sources import store
from eventlens.sources.tables import read_revisions


def _files(path):
    out = {}
    local = path[len("file:"):] if path.startswith("file:") else path
    for root, _, names in os.walk(local):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = (os.path.getsize(full), os.path.getmtime(full))
    return out


def test_rewriting_a_date_range_replaces_only_its_partitions(spark, data_dir):
    current = revisions.compact_metrics(read_revisions(spark, f"{data_dir}/sf0.01"))
    table = store.new_table(spark, "metrics", "window_date")
    store.write_partitioned(current, table, "window_start")
    dates = store.partition_dates(spark, table)
    first, rest = dates[0], dates[1:]
    before = {k: v for k, v in _files(table.path).items() if f"window_date={first}" not in k}
    assert before
    one_day = current.filter(F.to_date("window_start") == F.lit(first).cast("date"))
    loaded = store.write_partitioned(one_day.withColumn("event_count", F.col("event_count") + 1), table, "window_start")
    assert loaded == one_day.count()
    after = {k: v for k, v in _files(table.path).items() if f"window_date={first}" not in k}
    assert after == before and store.partition_dates(spark, table) == dates
    reread = store.read_table(spark, table)
    assert reread.count() == current.count()
    assert reread.filter(F.to_date("window_start") == F.lit(first).cast("date")).agg(F.sum("event_count")).first()[0] == (
        one_day.agg(F.sum("event_count")).first()[0] + one_day.count()
    )
    assert rest


def test_retention_drops_expired_segments_and_leaves_others(spark, data_dir):
    log = read_revisions(spark, f"{data_dir}/sf0.01")
    table = store.new_table(spark, "revision_log", "segment_date", REVISION_SCHEMA)
    store.write_partitioned(log, table, "updated_at")
    report = revisions.segment_report(store.read_table(spark, table), "2026-04-15T00:00:00Z")
    expired = [r["segment_date"].isoformat() for r in report.filter("action = 'delete'").collect()]
    kept_files = {k: v for k, v in _files(table.path).items() if not any(f"segment_date={d}" in k for d in expired)}
    assert expired and kept_files
    store.drop_partitions(spark, table, expired)
    assert _files(table.path) == kept_files
    assert not set(expired) & set(store.partition_dates(spark, table))


def test_retention_refuses_tables_it_did_not_create(spark, tmp_path):
    foreign = store.Table(str(tmp_path / "foreign"), "segment_date", REVISION_SCHEMA, owned=False)
    try:
        store.drop_partitions(spark, foreign, ["2026-01-01"])
    except PermissionError:
        return
    raise AssertionError("expected a refusal")


def test_table_created_only_if_absent(spark, tmp_path):
    name = "conform_target_test"
    assert store.create_table_if_absent(spark, name, METRICS_SCHEMA, str(tmp_path / "t"))
    assert not store.create_table_if_absent(spark, name, METRICS_SCHEMA, str(tmp_path / "t"))
    assert [f.name for f in spark.table(name).schema.fields] == [f.name for f in METRICS_SCHEMA.fields]



def test_merge_rewrites_only_touched_dates_and_is_idempotent(spark, data_dir):
    from eventlens.functions.timeutil import ts_lit
    from eventlens.plans.jobs import merge_into

    log = read_revisions(spark, f"{data_dir}/sf0.01")
    cut = "2026-04-27T18:37:00Z"
    table = store.new_table(spark, "metrics_current", "window_date")
    store.write_partitioned(revisions.compact_metrics(log.filter(F.col("updated_at") < ts_lit(cut))), table, "window_start")
    batch = log.filter(F.col("updated_at") >= ts_lit(cut))
    touched = {r["d"].isoformat() for r in batch.select(F.to_date("window_start").alias("d")).distinct().collect()}
    untouched = {k: v for k, v in _files(table.path).items() if not any(f"window_date={d}" in k for d in touched)}
    assert touched and untouched
    merge_into(spark, table, batch)
    first = store.read_table(spark, table)
    full = revisions.compact_metrics(log)
    assert first.exceptAll(full).count() == 0 and full.exceptAll(first).count() == 0
    merge_into(spark, table, batch)
    again = store.read_table(spark, table)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0
    assert {k: v for k, v in _files(table.path).items() if k in untouched} == untouched
