"""Convert files between formats."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.arguments import validate_choice
from millrace.codecs.avro import avro_type
from millrace.functions.csv_text import Dialect
from millrace.operators.csv_records import (
    csv_to_records,
    parse_header,
    cells_to_columns,
    split_lines,
)
from millrace.operators.failures import (
    raise_if_failures,
    split,
    split_once,
    stop_on_failure,
)
from millrace.operators.frames import repartition_across_cores, union_inputs
from millrace.session import create_work_folder
from millrace.sinks.delivery import write_and_commit, parse_partition_value
from millrace.sinks.files import append_files, file_writer, write_avro, write_parquet
from millrace.sources.csv import read_first_line, read_csv_lines, read_listed_csv
from millrace.sources.formats import (
    AvroSchema,
    avro_reader,
    inspect_avro_files,
    load_avro_schema,
    read_intact_avro,
    read_parquet,
)
from millrace.sources.inputs import scan_files
from millrace.sources.listing import list_files, iter_scan_groups
from millrace.sources.patterns import FilePattern, parent_folder
from millrace.sources.text import read_position

OUTPUT_FORMATS = ("avro", "parquet")
EXISTING_POLICIES = ("skip", "overwrite", "fail")

_INPUT_EXTENSION_PATTERN = r"\.(csv|json|avro|parquet)\z"


def convert_files(
    spark: SparkSession,
    pattern: str,
    input_format: str,
    output: str,
    output_format: str,
    schema: AvroSchema,
    quarantine: str | None = None,
    dialect: Dialect | str = Dialect(),
    shards: int | None = None,
) -> None:
    """Convert CSV, Avro or Parquet files to Avro or Parquet using an Avro schema.

    Invalid CSV records and corrupt Avro files are reported in the ``quarantine`` directory. If it
    is not set, they fail the job before anything is written.
    """
    validate_choice("the input format", input_format, ["csv", *OUTPUT_FORMATS])
    validate_choice(
        "the output format", output_format, sorted({*OUTPUT_FORMATS} - {input_format})
    )
    avro_schema = load_avro_schema(schema)
    dialect = Dialect.of(dialect)
    spark_schema = avro_type(avro_schema).spark_type

    def write_output(rows: DataFrame, invalid_df: DataFrame | None = None) -> None:
        if invalid_df is not None and quarantine is None:
            raise_if_failures(invalid_df)
        if output_format == "avro":
            write_avro(rows, output, shards, avro_schema)
        else:
            write_parquet(rows, output, shards)
        if invalid_df is not None and quarantine is not None:
            append_files(invalid_df, quarantine, "json")

    if input_format == "parquet":
        write_output(read_parquet(spark, pattern, spark_schema))
    elif input_format == "avro":
        write_output(*read_intact_avro(spark, pattern, avro_schema))
    else:
        lines_df = read_csv_lines(spark, pattern, dialect).select("file_path", "line")
        with split_once(csv_to_records(lines_df, spark_schema, dialect)) as (
            valid_df,
            invalid_df,
        ):
            write_output(valid_df.select("row.*"), invalid_df.drop("row"))


def convert_tree(
    spark: SparkSession,
    source: str,
    target: str,
    include: str = "**",
    output_format: str = "parquet",
    codec: str = "snappy",
    existing: str = "skip",
    csv_columns: Sequence[str] = (),
    dialect: Dialect | str = Dialect(),
) -> DataFrame:
    """Convert each CSV, JSON, Avro or Parquet file in a directory tree to a single output file.

    Relative paths are preserved. CSV columns are read as strings and named by ``csv_columns``,
    falling back to the file's header. Lines with a different number of fields are dropped.

    Returns one row per file with its ``file_path``, ``out_path`` and ``action``.
    """
    validate_choice("the output format", output_format, OUTPUT_FORMATS)
    validate_choice("the policy for existing outputs", existing, EXISTING_POLICIES)
    dialect = Dialect.of(dialect)
    files_df = _plan_outputs(
        spark, FilePattern(source, include), target, output_format, existing
    )
    pending_df = _with_layouts(
        files_df.where("action = 'converted'"), source, csv_columns, dialect
    )
    for (input_format, layout), paths in iter_scan_groups(
        pending_df, "input_format", "layout"
    ):
        rows = _read_files_with_layout(
            spark, source, paths, input_format, layout, csv_columns, dialect
        )
        _write_one_file_per_input(rows, paths, target, output_format, codec)
    return files_df


def _plan_outputs(
    spark: SparkSession,
    source: FilePattern,
    target: str,
    output_format: str,
    existing: str,
) -> DataFrame:
    inputs_df = list_files(spark, source).where(
        F.col("file_path").rlike(_INPUT_EXTENSION_PATTERN)
    )
    outputs_df = list_files(spark, FilePattern(target, "**")).toDF(
        "out_path", "out_bytes"
    )
    out_path = F.regexp_replace(
        "file_path", _INPUT_EXTENSION_PATTERN, f".{output_format}"
    )
    joined_df = (
        inputs_df.withColumn("out_path", out_path)
        .join(outputs_df, "out_path", "left")
        .checkpoint()
    )
    output_exists = F.col("out_bytes").isNotNull()
    if existing == "fail" and (conflict := joined_df.where(output_exists).first()):
        raise FileExistsError(f"the output {conflict.out_path} exists")
    if (
        duplicate := joined_df.groupBy("out_path")
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise ValueError(f"several inputs would become {duplicate.out_path}")
    action = F.when(output_exists & (existing == "skip"), "skipped").otherwise(
        "converted"
    )
    return joined_df.select("file_path", "out_path", action.alias("action"))


def _with_layouts(
    files_df: DataFrame, root: str, csv_columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Add a ``layout`` key that groups files that can share a single scan and schema."""
    input_format = F.col("input_format")
    formats_df = files_df.select(
        "file_path",
        F.regexp_extract("file_path", _INPUT_EXTENSION_PATTERN, 1).alias(
            "input_format"
        ),
    )
    header = (
        F.lit("")
        if csv_columns
        else read_first_line(root, F.col("file_path"), dialect.encoding)
    )
    avro_files_df = stop_on_failure(
        inspect_avro_files(formats_df.where(input_format == "avro"), root)
    )
    return union_inputs(
        formats_df.where(input_format == "csv").withColumn("layout", header),
        avro_files_df.withColumnRenamed("writer_schema", "layout"),
        formats_df.where(input_format.isin("json", "parquet")).withColumn(
            "layout", parent_folder("file_path")
        ),
    )


def _read_files_with_layout(
    spark: SparkSession,
    root: str,
    paths: list[str],
    input_format: str,
    layout: str,
    csv_columns: Sequence[str],
    dialect: Dialect,
) -> DataFrame:
    if input_format == "csv":
        column_names = csv_columns or parse_header(spark, layout, dialect)
        lines_df = read_listed_csv(spark, root, paths, dialect).withColumn(
            "position", read_position()
        )
        valid_df = split(
            split_lines(lines_df, dialect, len(column_names), len(column_names))
        ).good
        return valid_df.withColumn("record", F.struct(*cells_to_columns(column_names)))
    readers = {
        "json": lambda: spark.read.format("json").option("mode", "FAILFAST"),
        "parquet": lambda: spark.read.format("parquet").option("mergeSchema", True),
        "avro": lambda: avro_reader(spark).option("avroSchema", layout),
    }
    rows = scan_files(spark, readers[input_format](), root, paths)
    return rows.withColumn("position", read_position())


def _write_one_file_per_input(
    rows: DataFrame, paths: list[str], target: str, output_format: str, codec: str
) -> None:
    out_paths = {
        hashlib.sha256(
            path.encode()
        ).hexdigest(): f"{path.rpartition('.')[0]}.{output_format}"
        for path in paths
    }
    keyed_df = rows.withColumn("_file", F.sha2("file_path", 256))
    sorted_df = (
        repartition_across_cores(keyed_df, "_file")
        .sortWithinPartitions("_file", "position")
        .select("_file", "record.*")
    )
    writer = (
        file_writer(sorted_df, output_format)
        .option("compression", codec)
        .partitionBy("_file")
    )
    written_paths = write_and_commit(
        target, writer.save, place=lambda name: out_paths[parse_partition_value(name)]
    )

    if empty_out_paths := set(out_paths.values()) - set(written_paths):
        folder = storage.join(create_work_folder(rows.sparkSession), "schema_only")
        file_writer(sorted_df.drop("_file").limit(0), output_format).save(folder)
        (name,) = storage.list_data_files(folder)
        content = storage.read_bytes(storage.join(folder, name))
        for out_path in empty_out_paths:
            storage.write_bytes(storage.join(target, out_path), content)
