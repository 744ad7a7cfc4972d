"""Readers for message topics and keyed logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from millrace.operators.frames import broadcast_if_small, ensure_scan_parallelism
from millrace.sources.patterns import FilePattern
from millrace.streaming.runs import StreamRun

MESSAGE_SCHEMA = (
    "message_id string, topic string, ordering_key string, publish_time timestamp, "
    "payload binary, attributes map<string,string>"
)
LOG_RECORD_SCHEMA = (
    "topic string, partition_id long, log_offset long, record_key string, record_value string, "
    "create_time timestamp, append_time timestamp"
)
LOG_PARTITION_COLUMNS = ["topic", "partition_id"]
LOG_POSITION_COLUMNS = [*LOG_PARTITION_COLUMNS, "log_offset"]

_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class Topic:
    """A topic stored as Parquet. Topics may share a location; omit ``name`` to read them all."""

    location: str
    name: str | None = None


@dataclass(frozen=True)
class KeyedLog:
    """Topics of a partitioned log, located at a Parquet path or ``kafka://host:port``."""

    location: str
    topics: Sequence[str] = ()
    topic_prefix: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.topics, str) or bool(self.topics) == (
            self.topic_prefix is not None
        ):
            raise ValueError("name either a non-empty list of topics or a topic prefix")


@dataclass(frozen=True)
class Notifications:
    """A topic of object event notifications for a storage bucket."""

    topic: Topic
    bucket: str

    def announced_files(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        """Stream each finalized object's ``file_path`` with its message ID and publish time."""
        attrs = F.col("attributes")
        events = read_messages(spark, self.topic, run).where(
            (attrs["eventType"] == "OBJECT_FINALIZE")
            & (attrs["bucketId"] == self.bucket)
            & ~attrs["objectId"].endswith("/")
        )
        return events.select(
            "message_id", "publish_time", attrs["objectId"].alias("file_path")
        )


def read_messages(
    spark: SparkSession, topic: Topic, run: StreamRun | None = None
) -> DataFrame:
    """Read a topic's messages as a stream if ``run`` is given, otherwise as a batch."""
    messages = _stored(
        run.reader(spark) if run else spark.read, topic.location, MESSAGE_SCHEMA
    )
    return (
        messages if topic.name is None else messages.where(F.col("topic") == topic.name)
    )


def read_keyed_log(
    spark: SparkSession, log: KeyedLog, run: StreamRun | None = None
) -> DataFrame:
    """Read a log from its earliest offsets, as a stream if ``run`` is given."""
    reader = run.reader(spark) if run else spark.read
    if log.location.startswith(_KAFKA_PREFIX):
        return from_kafka_rows(
            reader.format("kafka").options(**kafka_options(log)).load()
        )
    topic = F.col("topic")
    topic_filter = (
        topic.isin(list(log.topics))
        if log.topics
        else topic.startswith(log.topic_prefix)
    )
    return _stored(reader, log.location, LOG_RECORD_SCHEMA).where(topic_filter)


def read_messages_repartitioned(
    spark: SparkSession, topic: Topic, run: StreamRun | None = None
) -> DataFrame:
    """Like ``read_messages``, but repartition a backlog across cores if it has few files."""
    return _repartition_backlog(read_messages(spark, topic, run), topic.location, run)


def read_keyed_log_repartitioned(
    spark: SparkSession, log: KeyedLog, run: StreamRun | None = None
) -> DataFrame:
    """Like ``read_keyed_log``, but repartition a backlog across cores if it has few files."""
    return _repartition_backlog(read_keyed_log(spark, log, run), log.location, run)


def _repartition_backlog(
    rows: DataFrame, location: str, run: StreamRun | None
) -> DataFrame:
    """Repartition file backlogs only; live micro-batches would each write many small files."""
    is_backlog = (run is None or run.once) and not location.startswith(_KAFKA_PREFIX)
    return ensure_scan_parallelism(rows, location) if is_backlog else rows


def _stored(
    reader: DataFrameReader | DataStreamReader, location: str, schema: str
) -> DataFrame:
    return FilePattern.parse(location).scan(reader.format("parquet").schema(schema))


def kafka_options(log: KeyedLog) -> dict[str, str]:
    if log.topics:
        subscription = {"subscribe": ",".join(log.topics)}
    else:
        subscription = {"subscribePattern": rf"\Q{log.topic_prefix}\E.*"}
    servers = log.location.removeprefix(_KAFKA_PREFIX)
    return {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **subscription,
    }


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to log records. Brokers store create or append time, not both."""
    return rows.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.when(F.col("timestampType") == 0, F.col("timestamp")).alias("create_time"),
        F.col("timestamp").alias("append_time"),
    )


def replay_from(
    records: DataFrame, start: datetime, max_records: int | None = None
) -> DataFrame:
    """Replay each partition from ``start_offset``, its first offset appended at or after ``start``.

    ``max_records`` keeps the records closest to each start offset, so the limit leaves no gaps.
    """
    start_offsets = (
        records.where(F.col("append_time") >= start)
        .groupBy(LOG_PARTITION_COLUMNS)
        .agg(F.min("log_offset").alias("start_offset"))
    )
    relative_offset = F.col("log_offset") - F.col("start_offset")
    joined = records.join(broadcast_if_small(start_offsets), LOG_PARTITION_COLUMNS)
    replayed = joined.where(F.col("log_offset") >= F.col("start_offset"))
    if max_records is None:
        return replayed
    return replayed.orderBy(relative_offset, *LOG_PARTITION_COLUMNS).limit(max_records)
