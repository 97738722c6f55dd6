"""Date-partitioned Parquet tables: writes, partition replacement and retention.

Tables are plain Parquet folders partitioned by a date column, so readers prune
partitions from a date predicate and a rewrite touches only the dates it
names (dynamic partition overwrite). Nothing is written over a path that the
same query reads: merges stage their result first. What is staged stays until it
is in place, so a run that ends between the removal of a date's old files and the
arrival of its new ones loses nothing: the next one finishes the swap.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventlens.model import METRICS_SCHEMA
from eventlens.session import new_work_dir, use_utc


@dataclass(frozen=True)
class Table:
    """A table folder. ``owned`` marks a folder this process created in this run;
    only such tables may have files removed by retention."""

    path: str
    partition_col: str
    schema: StructType
    owned: bool = False


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it is there."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def new_table(spark: SparkSession, name: str, partition_col: str, schema: StructType = METRICS_SCHEMA) -> Table:
    """A fresh, owned table folder under the shared checkpoint root."""
    return Table(new_work_dir(spark, name), partition_col, schema, owned=True)


def write_partitioned(df: DataFrame, table: Table, date_of: str, mode: str = "overwrite", order: str | None = None) -> int:
    """Write rows partitioned by the UTC date of ``date_of``; returns the rows written.

    With ``mode="overwrite"`` only the dates present in ``df`` are replaced
    (dynamic partition overwrite), so re-running a date range is idempotent and
    leaves other dates untouched. The count is observed during the write, not
    by a second pass.
    """
    spark = df.sparkSession
    use_utc(spark)
    obs = Observation(f"rows_{os.path.basename(table.path)}".replace("-", "_"))
    out = df.withColumn(table.partition_col, F.to_date(F.col(date_of))).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_dates(gathered(out, [table.partition_col]), table.path, table.partition_col, mode, order)
    try:
        return int(obs.get["rows"])
    except Py4JJavaError:  # a result known to be empty is planned away, and its count with it
        return 0


def gathered(df: DataFrame, parts: list[str]) -> DataFrame:
    """The rows gathered by partition, so that the number of files follows the size of the data and not
    the number of tasks; large partitions are split."""
    return df.hint("rebalance", *[F.col(p) for p in parts])


def write_dates(df: DataFrame, path: str, partition_col: str | list[str], mode: str = "overwrite", order: str | None = None) -> None:
    """Write rows that carry their partition columns; an overwrite replaces only the dates they have.

    Every task writes a file for each date it has, so rows should lie ``gathered``.
    ``order`` sorts each file by a column, so that a filter on it skips most of the file.
    """
    parts = [partition_col] if isinstance(partition_col, str) else partition_col
    rows = df.sortWithinPartitions(*parts, order) if order else df
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(*parts).parquet(path)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a Parquet folder in a declared schema; none if nothing was written there."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table: Table, dates: list[dt.date] | None = None, with_partition: bool = False) -> DataFrame:
    """The table's rows in its declared schema; the partition column only if asked for.

    ``dates`` limits the read to those partitions; the others are not opened.
    """
    part = table.partition_col
    df = read_folder(spark, table.path, StructType([*table.schema.fields, StructField(part, DateType())]))
    if dates is not None:
        df = df.filter(F.col(part).isin(dates) if dates else F.lit(False))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields], *[part] * with_partition)


def partition_dates(spark: SparkSession, table: Table) -> list[str]:
    """The partition values present in the table folder (a listing, no data read)."""
    fs, jpath = _fs(spark, table.path)
    if not fs.exists(jpath):
        return []
    prefix = f"{table.partition_col}="
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def drop_partitions(spark: SparkSession, table: Table, dates: list[str]) -> list[str]:
    """Remove whole date partitions of an owned table; other partitions stay byte-for-byte.

    Refuses tables this process did not create in this run.
    """
    if not table.owned:
        raise PermissionError("retention removes partitions only from tables created by this run")
    removed = []
    for day in dates:
        fs, jpath = _fs(spark, os.path.join(table.path, f"{table.partition_col}={day}"))
        if fs.exists(jpath) and fs.delete(jpath, True):
            removed.append(day)
    return removed


def replace_dates(rows: DataFrame, table: Table, dates: list[dt.date]) -> None:
    """Put the rows, which carry the partition column, in place of all that the table holds for ``dates``."""
    spark = rows.sparkSession
    touched = spark.createDataFrame([(d,) for d in dates], StructType([StructField(table.partition_col, DateType())]))
    replace_parts(rows, table.path, touched)


def replace_parts(rows: DataFrame, path: str, touched: DataFrame, in_place: bool = False) -> None:
    """Put the rows in place of all that the ``touched`` partitions hold, one row of partition values for each.

    Both are staged beside the table first. Once the partitions are listed, the swap
    takes place: now, or through ``finish_swaps`` if this run ends before. A table that
    isn't there yet has nothing to lose, so its rows are written at once. Rows are gathered
    by partition once, or not at all if they are ``in_place``: read from the table's own
    files and not shuffled since.
    """
    spark, staging = rows.sparkSession, f"{path}_staging/{uuid.uuid4().hex}"
    rows = rows if in_place else gathered(rows, touched.columns)
    if not _exists(spark, path):
        write_dates(rows, path, touched.columns)
        return
    rows.write.option("compression", "zstd").parquet(f"{staging}/rows")
    touched.coalesce(1).write.parquet(f"{staging}/touched")
    _swap(spark, path, staging)
    remove_staging(spark, staging)


def _swap(spark: SparkSession, path: str, staging: str) -> None:
    """Move staged rows into the table. Doing it again changes nothing."""
    rows, touched = spark.read.parquet(f"{staging}/rows"), spark.read.parquet(f"{staging}/touched")
    parts = touched.columns
    write_dates(rows, path, parts)
    emptied = touched.join(rows.select(*parts).distinct(), parts, "left_anti").collect()
    for values in emptied:
        folder = "/".join([path, *(f"{p}={v}" for p, v in zip(parts, values, strict=True))])
        if _exists(spark, folder):
            spark.createDataFrame([], rows.drop(*parts).schema).coalesce(1).write.mode("overwrite").parquet(folder)


def finish_swaps(spark: SparkSession, path: str) -> int:
    """Finish the swaps that earlier runs left half done in a table, and mark them so; returns their number."""
    fs, folder = _fs(spark, f"{path}_staging")
    if not fs.exists(folder):
        return 0
    finished = 0
    for entry in sorted(fs.listStatus(folder), key=lambda s: s.getModificationTime()):
        staging = entry.getPath().toString()
        done = _fs(spark, f"{staging}/_DONE")[1]
        if fs.exists(done) or not _exists(spark, f"{staging}/touched/_SUCCESS"):
            continue
        _swap(spark, path, staging)
        fs.create(done).close()
        finished += 1
    return finished


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller made in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType, location: str) -> bool:
    """Create a Parquet catalog table with the declared schema unless it exists.

    Returns True when this call created it. Running again changes nothing.
    """
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return True
