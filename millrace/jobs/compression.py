"""Compress and decompress files in parallel, streaming each file in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace import storage
from millrace.arguments import validate_choice
from millrace.codecs.compression import (
    DECOMPRESSORS,
    EXTENSIONS,
    CorruptFileError,
    compress,
    decompress,
)
from millrace.operators.failures import fail_when, split
from millrace.operators.frames import repartition_across_cores, union_inputs
from millrace.sinks.files import write_failure_list
from millrace.sources.listing import list_files
from millrace.sources.patterns import FilePattern

RecodeFn = Callable[[BinaryIO, BinaryIO, str], None]

_RESULT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "out_name": pa.string(),
        "out_bytes": pa.int64(),
        "step": pa.string(),
        "error": pa.string(),
    }
)


def compress_files(
    spark: SparkSession,
    pattern: str,
    output: str,
    failure_file: str,
    codec: str = "gzip",
) -> DataFrame:
    """Compress each file to its relative path under ``output``, appending the codec's extension.

    Returns one row per ``file_path`` with its ``out_name`` and ``out_bytes``, or its ``failure``.
    """
    validate_choice("the codec", codec, EXTENSIONS)
    file_pattern = FilePattern.parse(pattern)
    out_name = F.concat("file_path", F.lit(EXTENSIONS[codec]))
    files_df = list_files(spark, file_pattern, markers=True).withColumn(
        "out_name", out_name
    )

    def compress_stream(source: BinaryIO, target: BinaryIO, path: str) -> None:
        compress(source, target, codec, path.rpartition("/")[2])

    return _report_failures(
        _rewrite(files_df, compress_stream, file_pattern.root, output), failure_file
    )


def decompress_files(
    spark: SparkSession,
    pattern: str,
    output: str,
    failure_file: str,
    suffix: str | None = None,
) -> DataFrame:
    """Decompress each file, inferring the codec from its extension.

    The output name is the input name plus ``suffix`` if given, or minus its extension otherwise.

    Returns the same columns as ``compress_files``. A file fails as 'unknown_extension', as
    'malformed', or as 'name_clash' if a valid file whose path sorts earlier has the same output
    name. Storage errors fail the task so that Spark retries it.
    """
    file_pattern = FilePattern.parse(pattern)
    extension_regex = r"\.[^./]*\z" if suffix else r"(?<=[^/])\.[^./]*\z"
    is_supported = F.regexp_extract("file_path", extension_regex, 0).isin(
        *DECOMPRESSORS
    )
    if suffix:
        out_name = F.concat("file_path", F.lit(suffix))
    else:
        out_name = F.regexp_replace("file_path", extension_regex, "")
    reason = F.when(
        ~is_supported, f"the name ends in none of {', '.join(DECOMPRESSORS)}"
    )
    files_df = list_files(spark, file_pattern, markers=True).select("file_path")
    supported_df, unsupported_df = split(
        fail_when(files_df, "unknown_extension", reason)
    )

    def decompress_stream(source: BinaryIO, target: BinaryIO, path: str) -> None:
        target.writelines(decompress(source, path[path.rindex(".") :]))

    results_df = _rewrite(
        supported_df.withColumn("out_name", out_name),
        decompress_stream,
        file_pattern.root,
        output,
    )
    return _report_failures(union_inputs(results_df, unsupported_df), failure_file)


def _report_failures(results_df: DataFrame, failure_file: str) -> DataFrame:
    results_df = results_df.checkpoint()
    write_failure_list(split(results_df).bad, failure_file)
    return results_df


def _rewrite(
    files_df: DataFrame, recode: RecodeFn, root: str, output: str
) -> DataFrame:
    """Recode files, processing those that share an ``out_name`` in one task, sorted by path."""
    write_first_valid = partial(
        _write_first_valid, recode, root, storage.make_folder(output)
    )

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for out_name, group in groupby(rows, itemgetter("out_name")):
            results = write_first_valid(out_name, map(itemgetter("file_path"), group))
            yield pa.RecordBatch.from_pylist(list(results), _RESULT_SCHEMA)

    partitioned_df = repartition_across_cores(
        files_df, "out_name"
    ).sortWithinPartitions("out_name", "file_path")
    results_df = partitioned_df.mapInArrow(
        rewrite_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
    return fail_when(results_df, F.col("step"), F.col("error")).drop("step", "error")


def _write_first_valid(
    recode: RecodeFn, root: str, output: str, out_name: str, paths: Iterable[str]
) -> Iterator[dict]:
    out_path = storage.join(output, out_name)
    first_valid_path = None
    for path in paths:
        try:
            source = storage.open_file(storage.join(root, path))
        except (FileNotFoundError, PermissionError) as error:
            yield {"file_path": path, "step": "unreadable", "error": str(error)}
            continue
        # Once the output is written, validate the remaining files without writing them.
        sink = (
            pa.MockOutputStream() if first_valid_path else storage.create_file(out_path)
        )
        try:
            with source, sink as target:
                recode(source, target, path)
                size = target.tell()
        except CorruptFileError as error:
            yield {"file_path": path, "step": "malformed", "error": str(error)}
            continue
        if first_valid_path:
            yield {
                "file_path": path,
                "step": "name_clash",
                "error": f"same output as {first_valid_path}",
            }
        else:
            first_valid_path = path
            yield {"file_path": path, "out_name": out_name, "out_bytes": size}
