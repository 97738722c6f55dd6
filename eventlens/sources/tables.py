"""Readers for the archived input tables, with their declared schemas.

Schemas are declared, never inferred, so a scan reads only the columns a query
uses and filters on key columns reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.model import MESSAGE_SCHEMA, PROBE_SCHEMA, REVISION_SCHEMA
from eventlens.session import use_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Broker messages as archived: key, value, topic, partition, offset, timestamp."""
    use_utc(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, "event_messages"))


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The revision log of 5-minute metrics, one row per indexed revision."""
    use_utc(spark)
    return spark.read.schema(REVISION_SCHEMA).parquet(table_path(root, "metric_revisions"))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Live KPI snapshots pushed by the API nodes."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, "kpi_snapshots"))


def read_probes(spark: SparkSession, root: str) -> DataFrame:
    """Timed groups of store writes from load runs."""
    use_utc(spark)
    return spark.read.schema(PROBE_SCHEMA).parquet(table_path(root, "write_probes"))
