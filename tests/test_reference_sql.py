"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from eventlens.operators.sql import names, reference_sql
from eventlens.plans import jobs

TABLES = ("event_messages", "metric_revisions", "kpi_snapshots", "write_probes")
# Streaming replays are compared with their batch forms in test_streaming.
BATCH_FORM = {"dead_letter_stream": "dead_letters_job", "stream_user_sessions": "user_sessions_job"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    result = con.execute(reference_sql(name))
    expected_cols = [c[0] for c in result.description]
    expected = _rows(result.fetchall())
    job = getattr(jobs, BATCH_FORM.get(name, f"{name}_job"))
    df = job(spark, folder)
    assert df.columns == expected_cols
    assert _rows(df.collect()) == expected
