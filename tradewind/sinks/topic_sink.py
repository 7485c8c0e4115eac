"""Publishing encoded records to a topic folder in the raw topic layout.

A topic folder holds parquet files with Spark's topic columns (``key, value,
topic, partition, offset, timestamp``), the layout :mod:`tradewind.streaming.jobs`
reads as a stream.  A record keeps its arrival time, and its sequence number
is its offset, so writing it again can't give it another place.  Records that
agree in a chosen column share a partition: with the arrival time, the topic read
by (timestamp, partition, offset) has the order of arrival; with the key, a reader
of one partition sees all records of a key.  A failed write raises and fails the
job: nothing is skipped or swallowed.  With the Kafka connector, the same records go to a
broker through ``write.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_topic_records(records: DataFrame, topic: str, partitions: int = 8, spread_by: str = "arrival_ts") -> DataFrame:
    """``seq, arrival_ts, key, value`` rows in the raw topic layout."""
    return records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(spread_by), F.lit(partitions)).cast("int").alias("partition"),
        F.col("seq").alias("offset"),
        F.col("arrival_ts").alias("timestamp"),
    )


def publish_to_folder(
    records: DataFrame,
    unencodable: DataFrame,
    topic_path: str,
    report_path: str,
    topic: str,
    partitions: int = 8,
) -> None:
    """Write records to a new topic folder and the rows that could not be encoded to a new report.

    A run over folders that exist fails, so it can't double the records.
    """
    as_topic_records(records, topic, partitions).write.parquet(topic_path)
    unencodable.write.parquet(report_path)


def publish_stream(
    records: DataFrame, topic_path: str, checkpoint: str, topic: str, partitions: int = 8, trigger_once: bool = False,
    spread_by: str = "arrival_ts",
) -> StreamingQuery:
    """Write a stream of records to a topic folder.

    Spark's file sink lists the files of each finished batch once, so neither a
    batch that runs again nor a restart doubles records.
    """
    return _append_files(as_topic_records(records, topic, partitions, spread_by), f"publish-{topic}", topic_path, checkpoint, trigger_once)


def report_stream(unencodable: DataFrame, report_path: str, checkpoint: str, topic: str, trigger_once: bool = False) -> StreamingQuery:
    """Write the rows of a stream that have no record in ``topic`` to a report, with a checkpoint of its own."""
    return _append_files(unencodable, f"unsent-{topic}", report_path, checkpoint, trigger_once)


def _append_files(rows: DataFrame, name: str, path: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").queryName(name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).start(path)


def publish_to_kafka(records: DataFrame, servers: str, topic: str, security_protocol: str = "PLAINTEXT") -> None:
    """Write records to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.security.protocol", security_protocol)
        .option("topic", topic)
        .save()
    )
