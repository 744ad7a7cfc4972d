"""Read and write examples in TFRecord format."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace import storage
from millrace.codecs import tfrecord
from millrace.operators.frames import repartition_across_cores
from millrace.sinks.delivery import write_and_commit_partitions
from millrace.sources.listing import list_files
from millrace.sources.patterns import FilePattern

_LIST_KINDS = {
    "array<bigint>": "int64_list",
    "array<float>": "float_list",
    "array<binary>": "bytes_list",
}


def _get_feature_kinds(feature_schema: StructType) -> dict[str, str]:
    return {
        field.name: _LIST_KINDS[field.dataType.simpleString()]
        for field in feature_schema
    }


def write_tfrecord(examples: DataFrame, root: str, suffix: str = ".tfrecord") -> None:
    """Write each row's ``features`` struct to the directory named by its ``split`` column.

    Each task writes one shard per split, which avoids a shuffle.
    """
    kinds = _get_feature_kinds(examples.schema["features"].dataType)
    storage.require_empty(root)

    def write_shards(output_dir: str, batches: Iterator[pa.RecordBatch]) -> None:
        shard_name = f"part-{TaskContext.get().partitionId():05d}{suffix}"
        shards = {}
        with ExitStack() as open_files:
            for batch in batches:
                for split in pc.unique(batch["split"]).to_pylist():
                    if split not in shards:
                        shard = storage.create_file(
                            storage.join(output_dir, split, shard_name)
                        )
                        shards[split] = open_files.enter_context(shard)
                    rows = batch["features"].filter(pc.equal(batch["split"], split))
                    records = tfrecord.encode_examples(rows, kinds)
                    shards[split].write(tfrecord.frame_records(records))

    write_and_commit_partitions(
        examples.select("split", "features"), root, write_shards
    )


def read_tfrecord(
    spark: SparkSession, pattern: str, feature_schema: StructType
) -> DataFrame:
    """Read the ``file_path`` and ``features`` of each example, verifying all checksums."""
    file_pattern = FilePattern.parse(pattern)
    kinds = _get_feature_kinds(feature_schema)
    schema = (
        StructType()
        .add("file_path", "string")
        .add("features", feature_schema.toNullable())
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with storage.open_file(storage.join(file_pattern.root, path)) as source:
                buffered = pa.BufferedInputStream(source, storage.CHUNK_BYTES)
                for records in tfrecord.read_records(buffered):
                    rows = [
                        tfrecord.decode_example(record, kinds) for record in records
                    ]
                    yield pa.record_batch(
                        [[path] * len(rows), rows], schema=arrow_schema
                    )

    return repartition_across_cores(list_files(spark, file_pattern)).mapInArrow(
        read_files, schema
    )
