"""Message streams: a live broker subscription, or a replay of archived messages.

Both give the broker envelope (key, value, topic, partition, offset, timestamp,
timestampType), so every streaming job runs unchanged on either.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.model import MESSAGE_SCHEMA
from eventlens.session import use_utc


def broker_stream(spark: SparkSession, servers: str, topic: str = "app-events", **options: str) -> DataFrame:
    """Subscribe to a topic from the latest offset, tolerating offsets lost to retention.

    Needs the Kafka connector on the classpath.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])


def archive_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream archived message files from a folder and its subfolders, oldest file first."""
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stage_replay(messages: DataFrame, folder: str, files: int, copies: bool = False) -> list[str]:
    """Lay archived messages out as ``files`` files in arrival order, for a paced replay.

    Each file holds one contiguous range of arrival time, so streaming them one
    file per trigger replays the topic in the order the broker received it.
    Copies of a message (same topic, partition and offset) are left out, since a
    broker never sends an offset twice, unless ``copies`` are asked for. Returns the file folders in replay order.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    once = messages if copies else messages.dropDuplicates(["topic", "partition", "offset"])
    ordered = once.repartitionByRange(files, "timestamp", "partition", "offset")
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    tagged.write.partitionBy("_part").parquet(folder)
    spark = messages.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith("_part=")),
        key=lambda n: int(n.split("=", 1)[1]),
    )
    # The file source replays oldest file first; files written by one job can
    # share a modification time, so stamp them in arrival order.
    base_ms = int(time.time() * 1000) - 1000 * (len(parts) + 1)
    for i, name in enumerate(parts):
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))):
            if status.getPath().getName().endswith(".parquet"):
                fs.setTimes(status.getPath(), base_ms + 1000 * i, -1)
    return [os.path.join(folder, p) for p in parts]


def publish_to_broker(messages: DataFrame, servers: str, topic: str = "app-events") -> None:
    """Write keyed messages (``key``, ``value`` as text or bytes) to a topic.

    The producer routes each key to one topic partition, so no shuffle is
    needed. Needs the Kafka connector on the classpath.
    """
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
