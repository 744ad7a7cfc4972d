"""Publish messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sinks.files import append_files
from millrace.sources.messages import MESSAGE_SCHEMA, Topic
from millrace.streaming.runs import Batch


def publish_messages(rows: DataFrame, topic: Topic, batch: Batch | None = None) -> None:
    """Publish each row's ``payload`` (string or binary) with any other message columns present.

    If absent, the ``message_id`` and ``publish_time`` columns default to a random UUID and the
    current timestamp.
    """
    if topic.name is None:
        raise ValueError("a topic needs a name to be published to")
    message_columns = {
        "message_id": F.expr("uuid()"),
        "publish_time": F.current_timestamp(),
        **{name: rows[name] for name in rows.columns},
        "topic": F.lit(topic.name),
    }
    messages_df = rows.select(
        [
            message_columns.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(MESSAGE_SCHEMA)
        ]
    )
    append_files(
        messages_df, topic.location, "parquet", batch and batch.part(topic.name)
    )
