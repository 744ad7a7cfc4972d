"""Generate synthetic records and write them to a table, topic or directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.operators.generate import generate_records
from millrace.sinks.files import WindowedFileSink
from millrace.sinks.messages import publish_messages
from millrace.sources.messages import Topic
from millrace.tables import Table


def generate(
    spark: SparkSession,
    template_file: str,
    count: int,
    sink: Table | Topic | WindowedFileSink,
    seed: int = 100,
) -> None:
    """Write ``count`` synthetic records to ``sink``.

    Table, Avro and Parquet sinks receive typed rows. Topic and text sinks receive JSON.
    """
    records_df = generate_records(
        spark, storage.read_bytes(template_file).decode(), count, seed
    )
    typed_df = records_df.select("record_no", "record.*")
    json_df = records_df.select(F.to_json("record").alias("payload"))
    match sink:
        case Table():
            sink.append(typed_df)
        case Topic():
            publish_messages(json_df, sink)
        case WindowedFileSink():
            output_df = json_df if sink.file_format == "text" else typed_df
            sink.write(output_df.select("*", sink.folder(F.current_timestamp())))
        case _:
            raise TypeError(f"records cannot be written to {sink!r}")
