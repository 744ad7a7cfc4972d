"""NDJSON bulk request files for a search index: an action line, then an optional document line."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions import json_text
from millrace.functions.columns import ascii_lower
from millrace.operators.frames import evaluate_once
from millrace.sinks.delivery import write_and_commit_partitions
from millrace.sources.patterns import FilePattern
from millrace.streaming.runs import Batch

_ACTION_PATTERN = r'(\{"delete":[^\n]*|[^\n]*\n[^\n]*)\n'


@dataclass(frozen=True)
class BulkFileTarget:
    """Output folder and per-request size limits for bulk request files."""

    location: str
    max_actions: int = 1000
    max_bytes: int = 5 << 20


def build_bulk_action(
    document: Column,
    index: Column,
    doc_id: Column | None = None,
    partial_update: bool = False,
    is_delete: Column | None = None,
) -> Column:
    """Build the bulk action that creates, partially updates or deletes one JSON document."""
    if doc_id is None and (partial_update or is_delete is not None):
        raise ValueError("updates and deletes need a document id")
    metadata = [ascii_lower(index).alias("_index")]
    if doc_id is not None:
        metadata.append(doc_id.cast("string").alias("_id"))

    def build_action_line(name: str) -> Column:
        return F.to_json(F.struct(F.struct(*metadata).alias(name)))

    body = F.replace(F.replace(document, F.lit("\n")), F.lit("\r"))
    if partial_update:
        body = json_text.object_from_columns(
            {"doc": body, "doc_as_upsert": F.lit("true")}
        )
    action = F.concat(
        build_action_line("update" if partial_update else "create"), F.lit("\n"), body
    )
    return (
        action
        if is_delete is None
        else F.when(is_delete, build_action_line("delete")).otherwise(action)
    )


def write_bulk_index(
    actions_df: DataFrame, target: BulkFileTarget, batch: Batch | None = None
) -> None:
    """Write a ``build_bulk_action`` column as request files, in one pass and without a shuffle.

    Each task fills its files up to the target's limits. An action larger than ``max_bytes`` is
    written to its own file.
    """

    def write_partition(folder: str, record_batches: Iterator[pa.RecordBatch]) -> None:
        writer_id = storage.unique_name()
        for i, request in enumerate(_batch_requests(record_batches, target)):
            storage.write_bytes(
                storage.join(folder, f"part-{writer_id}-{i:06d}.ndjson"), request
            )

    lines = F.concat("text", F.lit("\n")).cast("binary").alias("lines")
    write_and_commit_partitions(
        actions_df.toDF("text").select(lines), target.location, write_partition, batch
    )


def _batch_requests(
    record_batches: Iterator[pa.RecordBatch], target: BulkFileTarget
) -> Iterator[bytes]:
    def count_within_limits(actions: pa.Array) -> int:
        cumulative_bytes = (
            pc.binary_length(actions[: target.max_actions]).to_numpy().cumsum()
        )
        return max(int(cumulative_bytes.searchsorted(target.max_bytes, "right")), 1)

    def concat_actions(actions: pa.Array) -> bytes:
        return pc.binary_join(
            pa.ListArray.from_arrays([0, len(actions)], actions), b""
        )[0].as_py()

    buffer = pa.array([], pa.binary())
    for record_batch in record_batches:
        buffer = pa.concat_arrays(
            [buffer, record_batch["lines"].drop_null().cast(buffer.type)]
        )
        while (count := count_within_limits(buffer)) < len(buffer):
            yield concat_actions(buffer[:count])
            buffer = buffer[count:]
    if len(buffer):
        yield concat_actions(buffer)


def read_bulk_index(spark: SparkSession, source: BulkFileTarget) -> DataFrame:
    """Read bulk request files into one row per action.

    The columns are ``batch_id``, ``action``, ``index_name``, ``doc_id`` and ``document``.
    """
    files_df = FilePattern(source.location, "**").scan(
        spark.read.format("text").option("wholetext", True),
        F.col("_metadata.file_name").alias("batch_id"),
    )
    actions_df = files_df.select(
        "batch_id",
        F.explode(F.regexp_extract_all("value", F.lit(_ACTION_PATTERN))).alias(
            "request"
        ),
    )
    lines = F.split("request", "\n")
    header = F.from_json(lines[0], "map<string,struct<_index:string,_id:string>>")
    return evaluate_once(actions_df, header=F.map_entries(header)[0]).select(
        "batch_id",
        F.col("header.key").alias("action"),
        F.col("header.value._index").alias("index_name"),
        F.col("header.value._id").alias("doc_id"),
        F.get(lines, 1).alias("document"),
    )
