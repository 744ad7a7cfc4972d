"""Readers for structured file formats: JSON Lines, Avro and Parquet."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.codecs.avro import AVRO_FORMAT, avro_type, inspect_container
from millrace.operators.cells import WIDE_ROW_CELLS
from millrace.operators.failures import (
    Outcome,
    decode_text,
    fail_when,
    split,
    stop_on_failure,
)
from millrace.operators.frames import (
    empty_frame,
    local_frame,
    repartition_across_cores,
    union_inputs,
)
from millrace.operators.rows import json_to_rows
from millrace.operators.transforms import apply_with_error_capture
from millrace.schemas import Schema, load_schema
from millrace.sources.inputs import scan_files, scan_matching
from millrace.sources.listing import list_files, iter_scan_groups
from millrace.sources.patterns import FilePattern
from millrace.sources.text import read_text

AvroSchema = dict | str

_CONTAINER_METADATA_SCHEMA = (
    StructType().add("writer_schema", "string").add("record_count", "long")
)


def load_avro_schema(schema: AvroSchema) -> dict:
    """Load an Avro schema from a file path, or return an already parsed schema as is."""
    return schema if isinstance(schema, dict) else storage.read_json(schema)


def read_json(spark: SparkSession, pattern: str, schema: Schema) -> DataFrame:
    """Read JSON Lines as nested rows. A line that violates the schema fails the job."""
    lines = read_text(spark, pattern).where(F.col("line") != "")
    records = json_to_rows(decode_text(lines, F.col("line")), load_schema(schema))
    return stop_on_failure(records).select("row.*")


def read_parquet(
    spark: SparkSession, pattern: str, schema: Schema | None = None
) -> DataFrame:
    reader = spark.read.format("parquet")
    return _records(
        spark, reader.schema(load_schema(schema)) if schema else reader, pattern
    )


def _records(spark: SparkSession, reader: DataFrameReader, pattern: str) -> DataFrame:
    return scan_matching(spark, reader, FilePattern.parse(pattern)).select("record.*")


def avro_reader(
    spark: SparkSession, schema: AvroSchema | None = None
) -> DataFrameReader:
    """Build an Avro reader that keeps logical type and record names as column metadata."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is None:
        return reader
    parsed = load_avro_schema(schema)
    return reader.schema(avro_type(parsed).spark_type).option(
        "avroSchema", json.dumps(parsed)
    )


def read_avro(
    spark: SparkSession, pattern: str, schema: AvroSchema | None = None
) -> DataFrame:
    """Read Avro container files with a reader schema, or infer it from one of the files."""
    return _records(spark, avro_reader(spark, schema), pattern)


def read_wide_rows(spark: SparkSession, pattern: str, file_format: str) -> DataFrame:
    """Read an Avro or Parquet wide-column backup, with a ``key`` and its ``cells`` per record."""
    reader = (
        avro_reader(spark) if file_format == "avro" else spark.read.format(file_format)
    )
    return _records(
        spark, reader.schema(f"key binary, cells {WIDE_ROW_CELLS}"), pattern
    )


def inspect_avro_files(files: DataFrame, root: str) -> DataFrame:
    """Add each file's ``writer_schema`` and ``record_count``, marking corrupt files as failed."""

    def read_metadata(path: str) -> tuple[str, int]:
        with storage.open_file(storage.join(root, path)) as source:
            schema, record_count = inspect_container(source)
        if json.loads(schema)["type"] != "record":
            raise ValueError("the file holds no records")
        return schema, record_count

    inspected = apply_with_error_capture(
        files,
        "read",
        read_metadata,
        "file_path",
        _CONTAINER_METADATA_SCHEMA,
        fatal=(OSError,),
    )
    return inspected.select("*", "result.*").drop("result")


def flag_incomplete_reads(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Mark inspected files as failed if a lenient scan's ``count`` is not ``record_count``."""
    count_mismatch = F.coalesce("count", F.lit(0)) != F.col("record_count")
    reason = F.when(count_mismatch, "the file cannot be read to its end")
    return fail_when(files.join(counts, "file_path", "left"), "read", reason).drop(
        "count"
    )


def read_intact_avro(spark: SparkSession, pattern: str, schema: AvroSchema) -> Outcome:
    """Return the records from fully readable Avro files, along with the files that failed.

    The first pass only counts records, with ``ignoreCorruptFiles`` enabled. Files that pass are
    reread strictly, so corrupt files contribute no rows and valid files are never silently
    truncated.
    """
    file_pattern = FilePattern.parse(pattern)
    inspected = inspect_avro_files(
        repartition_across_cores(list_files(spark, file_pattern)), file_pattern.root
    ).checkpoint()

    def build_scans(files: DataFrame, ignore_corrupt: bool) -> list[DataFrame]:
        reader = avro_reader(spark, schema).option("ignoreCorruptFiles", ignore_corrupt)
        return [
            scan_files(spark, reader, file_pattern.root, paths)
            for _, paths in iter_scan_groups(files)
        ]

    path_dfs = [
        scan.select("file_path")
        for scan in build_scans(split(inspected).good, ignore_corrupt=True)
    ]
    rows_by_file = union_inputs(
        local_frame(spark, [], "file_path string"), *path_dfs
    ).groupBy("file_path")
    valid_files, corrupt_files = split(
        flag_incomplete_reads(inspected, rows_by_file.count()).checkpoint()
    )
    empty_df = empty_frame(spark, avro_type(load_avro_schema(schema)).spark_type)
    record_dfs = [
        scan.select("record.*")
        for scan in build_scans(valid_files, ignore_corrupt=False)
    ]
    return Outcome(
        union_inputs(empty_df, *record_dfs),
        corrupt_files.select("file_path", "failure"),
    )
