"""Physical plan properties: built-in expressions only, pruned scans, one dedup shuffle."""

from eventlens.operators import ingest, query, revisions, windows
from eventlens.sources import store
from eventlens.sources.tables import read_messages, read_revisions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_hot_paths(spark, data_dir):
    m = read_messages(spark, f"{data_dir}/sf0.001")
    for df in (windows.window_metrics(ingest.decode_events(m), (5, 15)), ingest.dead_letters(m), ingest.contract_violations(m)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    m = read_messages(spark, f"{data_dir}/sf0.001")
    plan = _plan(windows.window_metrics(ingest.decode_events(m, ["event_type", "region", "event_ts", "duration_ms", "amount_usd", "severity"])))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def _scan_line(df) -> str:
    return next(line for line in _plan(df).splitlines() if "FileScan" in line)


def test_date_range_prunes_partitions(spark, data_dir):
    table = store.new_table(spark, "pruning", "window_date")
    store.write_partitioned(revisions.compact_metrics(read_revisions(spark, f"{data_dir}/sf0.01")), table, "window_start")
    current = spark.read.parquet(table.path)
    scan = _scan_line(query.metrics_lookup(current, "purchase", "us-east", "2026-01-01T00:00:00Z", "2026-01-31T23:59:59Z"))
    assert "PartitionFilters: [isnotnull(window_date" in scan and "2026-01-01" in scan
    assert "EqualTo(event_type,purchase)" in scan


def test_date_filter_passes_through_compaction(spark, data_dir):
    log = store.new_table(spark, "revision_log", "window_date")
    store.write_partitioned(read_revisions(spark, f"{data_dir}/sf0.01"), log, "window_start")
    current = revisions.compact_metrics(spark.read.parquet(log.path))
    df = query.metrics_timeseries(current, "event_count", "1h", "2026-01-01T00:00:00Z", "2026-01-31T23:59:59Z")
    scan = _scan_line(df)
    assert "PartitionFilters: [isnotnull(window_date" in scan and "2026-01-31" in scan
    full = query.metrics_timeseries(
        revisions.compact_metrics(read_revisions(spark, f"{data_dir}/sf0.01")), "event_count", "1h",
        "2026-01-01T00:00:00Z", "2026-01-31T23:59:59Z",
    )
    assert df.exceptAll(full).count() == 0 and full.exceptAll(df).count() == 0


def test_dashboard_jobs_read_a_stored_current_table(spark, data_dir):
    from eventlens.plans import jobs

    folder = f"{data_dir}/sf0.01"
    stored = store.new_table(spark, "metrics_current", "window_date")
    store.write_partitioned(revisions.compact_metrics(read_revisions(spark, folder)), stored, "window_start")
    for job, kwargs in (
        (jobs.metrics_lookup_job, {}),
        (jobs.metrics_timeseries_job, {"end": None}),
        (jobs.metrics_top_n_job, {"as_of": "2026-04-27T18:40:00Z"}),
        (jobs.current_stats_job, {}),
        (jobs.snapshot_series_job, {}),
    ):
        direct = job(spark, folder, **kwargs)
        from_table = job(spark, folder, current_path=stored.path, **kwargs)
        assert direct.columns == from_table.columns
        if "latest" in direct.columns:
            direct, from_table = direct.drop("latest"), from_table.drop("latest")
        assert direct.exceptAll(from_table).count() == 0 and from_table.exceptAll(direct).count() == 0
