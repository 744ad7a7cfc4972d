"""Read, write and verify checksum manifests of the form ``{"files": [{"name", "md5"}]}``."""

from __future__ import annotations

import base64
import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from millrace import storage
from millrace.codecs.json_stream import iter_array_elements
from millrace.operators.failures import decode_text
from millrace.operators.frames import repartition_across_cores, target_partition_count
from millrace.operators.ordering import concat_in_order
from millrace.operators.rows import json_to_rows
from millrace.sinks.files import write_named_files
from millrace.sources.patterns import sibling_path

_ENTRIES_TYPE = pa.list_(
    pa.struct({"entry_no": pa.int32(), "name": pa.string(), "md5": pa.string()})
)
_ENTRIES_PER_BLOCK = 10_000


def file_md5(root: str, path: Column) -> Column:
    """Compute the base64 MD5 of a file under ``root``, streaming it to support any file size."""

    def compute_md5(name: str) -> str:
        with storage.open_file(storage.join(root, name)) as source:
            return base64.b64encode(
                hashlib.file_digest(source, "md5").digest()
            ).decode()

    def compute_md5_batch(paths: pa.Array) -> pa.Array:
        return pa.array(
            [name and compute_md5(name) for name in paths.to_pylist()], pa.string()
        )

    return F.arrow_udf(compute_md5_batch, "string").asNondeterministic()(path)


def read_json_files(files: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Parse each small file into the ``row`` struct, marking schema violations as failed."""

    def read_contents(paths: pa.Array) -> pa.Array:
        locations = [storage.join(root, name) for name in paths.to_pylist()]
        return pa.array(map(storage.read_bytes, locations), pa.binary())

    read_udf = F.arrow_udf(read_contents, "binary").asNondeterministic()
    content_df = repartition_across_cores(files).withColumn(
        "content", read_udf("file_path")
    )
    return json_to_rows(decode_text(content_df, F.col("content")), schema).drop(
        "content", "text"
    )


def write_manifests(files: DataFrame, root: str, target: str) -> None:
    """Write each file's ``name`` and checksum to its ``manifest`` under ``target``.

    Entries are checksummed and serialized in parallel, range-partitioned by name, so the task that
    writes a manifest only concatenates the resulting blocks.
    """
    partitioned_df = files.repartitionByRange(
        target_partition_count(files.sparkSession), "manifest", "name"
    )
    entry = F.struct("name", file_md5(root, F.col("file_path")).alias("md5"))
    entries_df = partitioned_df.select(
        "manifest",
        "name",
        F.to_json(entry).alias("entry"),
        F.spark_partition_id().alias("part"),
    )
    grouped_entries = entries_df.groupBy(F.col("manifest").alias("file_path"), "part")
    blocks_df = grouped_entries.agg(
        concat_in_order("name", "entry", ",").alias("content")
    )
    write_named_files(blocks_df, target, head='{"files":[', separator=",", tail="]}")


def read_manifests(manifests: DataFrame, root: str) -> DataFrame:
    """Return one row per entry: ``manifest``, ``entry_no``, ``name``, ``md5`` and ``file_path``.

    Names are relative to the manifest's directory. A malformed manifest yields one row with a null
    name. Manifests can be any size: each is streamed once for validation and again for its entries.
    """
    passthrough_cols = [
        name for name in manifests.columns if name not in ("file_path", "size_bytes")
    ]
    files_df = repartition_across_cores(
        manifests.select(*passthrough_cols, F.col("file_path").alias("manifest"))
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["manifest"].to_pylist()):
                for block in batched(
                    _read_validated_entries(storage.join(root, path)),
                    _ENTRIES_PER_BLOCK,
                ):
                    yield batch.slice(row_index, 1).append_column(
                        "entries", pa.array([block], _ENTRIES_TYPE)
                    )

    schema = StructType(
        [*files_df.schema, StructField("entries", from_arrow_type(_ENTRIES_TYPE))]
    )
    entries_df = files_df.mapInArrow(list_entries, schema).select(
        *files_df.columns, F.inline("entries")
    )
    return entries_df.withColumn(
        "file_path", sibling_path(F.col("manifest"), F.col("name"))
    )


def _read_validated_entries(location: str) -> Iterable[tuple]:
    try:
        deque(_read_entries(location), maxlen=0)
    except (ValueError, RecursionError):
        return [(0, None, None)]
    return _read_entries(location)


def _read_entries(location: str) -> Iterator[tuple]:
    with storage.open_file(location) as source:
        for entry_no, entry in enumerate(iter_array_elements(source, "files")):
            match entry:
                case {"name": str(name), "md5": str(md5)}:
                    yield entry_no, name.encode(errors="replace"), md5.encode(
                        errors="replace"
                    )
                case _:
                    raise ValueError("an entry needs a name and a checksum")


def verify_checksums(entries: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Add each entry's ``status``: 'ok', 'mismatch', 'missing' or 'bad_manifest'."""
    joined_df = repartition_across_cores(entries.join(listing, "file_path", "left"))
    existing_path = F.when(F.col("size_bytes").isNotNull(), F.col("file_path"))
    status = (
        F.when(F.col("name").isNull(), "bad_manifest")
        .when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("_actual") == F.col("md5"), "ok")
        .otherwise("mismatch")
    )
    return (
        joined_df.withColumn("_actual", file_md5(root, existing_path))
        .withColumn("status", status)
        .drop("_actual")
    )
