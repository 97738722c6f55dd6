"""Archive segments: the messages of a day in order of arrival, cut wherever they reach a size.

A day's running total of bytes is made in two steps, so that no task holds a whole day:
sums per second of arrival, of which a day has 86,400, and then the order within a second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timeutil import Instant, interval_lit, ts_lit
from eventlens.model import MESSAGE_KEY

#: Bytes at which a segment closes.
MAX_BYTES = 1 << 30


def with_segments(messages: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Each message once, with ``bytes``, ``segment_date`` and ``segment_no``.

    The number is 1 plus how often the day's earlier messages fill ``max_bytes``, so
    later messages never change it. A message larger than that makes it skip.
    """
    second = F.date_trunc("second", "timestamp")
    rows = messages.withColumn("_second", second).repartition("_second")  # serves the removal of copies and the order alike
    rows = rows.dropDuplicates(["_second", *MESSAGE_KEY]).withColumn("bytes", F.coalesce(F.octet_length("value"), F.lit(0)).cast("long"))
    earlier = Window.partitionBy("segment_date").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_second").agg(F.sum("bytes").alias("_sum")).withColumn("segment_date", F.to_date("_second"))
    sums = sums.select("_second", "segment_date", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_second").orderBy("timestamp", *MESSAGE_KEY).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("bytes").over(inside), F.lit(0))).join(sums, "_second")
    number = F.floor((F.col("_before") + F.col("_inside")) / F.lit(max_bytes)).cast("long") + 1
    return rows.withColumn("segment_no", number).drop("_second", "_before", "_inside")


def archive_report(segmented: DataFrame, as_of: Instant, retention: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """One row per segment, with what to do with it: ``delete`` once its day ended ``retention`` ago, else ``keep``."""
    ends = F.col("segment_date").cast("timestamp") + interval_lit(dt.timedelta(days=1) + retention)
    return segmented.groupBy("segment_date", "segment_no").agg(
        F.count("*").alias("messages"), F.sum("bytes").alias("bytes"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival")
    ).withColumn("action", F.when(ends <= ts_lit(as_of), "delete").otherwise("keep"))
