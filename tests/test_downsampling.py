"""Daily rows that expiring metrics are folded into."""

from eventlens.model import METRICS_SCHEMA
from eventlens.plans import jobs
from eventlens.session import new_work_dir
from eventlens.sources import store


def _rows(df):
    return sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in df.collect()), key=repr)


def test_earlier_runs_and_an_interrupted_one_change_nothing(spark, data_dir):
    root, tables = f"{data_dir}/sf0.001", new_work_dir(spark, "downsampling")
    first = jobs.downsample_metrics_job(spark, root, "2026-07-26T18:37:00Z", tables=tables)
    total = first.groupBy().sum("event_count").first()[0]
    left = spark.read.parquet(f"{tables}/metrics_current").groupBy().sum("event_count").first()[0]
    assert total + left == jobs.compact_metrics_job(spark, root).groupBy().sum("event_count").first()[0]

    # As if a run had ended after it added to the daily rows: the folded rows are still in the 5-minute table.
    current = store.Table(f"{tables}/metrics_current", "window_date", METRICS_SCHEMA)
    store.write_partitioned(jobs.compact_metrics_job(spark, root), current, "window_start")
    later = "2026-08-01T00:00:00Z"
    assert _rows(jobs.downsample_metrics_job(spark, root, later, tables=tables)) == _rows(jobs.downsample_metrics_job(spark, root, later))
