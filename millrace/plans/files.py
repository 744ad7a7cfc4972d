"""Plans for file validation, format conversion, compression and word counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.codecs.avro import avro_type
from millrace.jobs import audits, compression, conversion, words
from millrace.operators import ordering
from millrace.operators.frames import union_inputs
from millrace.operators.manifests import file_md5
from millrace.plans.search import STOCK_COLUMNS
from millrace.plans.workspace import Workspace
from millrace.session import run_concurrently
from millrace.sinks.files import write_text

STOCK_ITEM = {
    "type": "record",
    "name": "StockItem",
    "fields": [
        {"name": "sku", "type": "string"},
        {"name": "label", "type": ["null", "string"]},
        {"name": "price", "type": ["null", "double"]},
        {"name": "qty", "type": ["null", "int"]},
        {"name": "in_stock", "type": ["null", "boolean"]},
    ],
}
DEPOT = {
    "type": "record",
    "name": "depots",
    "fields": [
        {"name": "depot_id", "type": "long"},
        {"name": "label", "type": ["null", "string"]},
        {"name": "opened_on", "type": ["null", "string"]},
    ],
}


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the different headers among the stock files and among the card files."""
    return audits.check_csv_headers(
        spark, Workspace(spark, data_dir).text_files("csv", "cards")
    )


def combine_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the lines of each ticket file into a comma-separated string."""
    lines = Workspace(spark, data_dir).input("file_lines")
    return ordering.combine_json_lines(
        lines.where(F.col("file_path").startswith("json/"))
    )


def _convert_and_read(
    work: Workspace, pattern: str, input_format: str, schema: dict, output_format: str
) -> DataFrame:
    output_dir = work.path(output_format)
    conversion.convert_files(
        work.spark,
        pattern,
        input_format,
        output_dir,
        output_format,
        schema,
        f"{output_dir}_quarantine",
    )
    spark_schema = avro_type(schema).spark_type
    df = work.written_files(output_dir, output_format, spark_schema)
    return df.select(F.lit(output_format).alias("file_format"), *spark_schema.names)


def convert_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stock files to typed Avro and to Parquet, and read both back."""
    work = Workspace(spark, data_dir)
    convert = partial(
        _convert_and_read, work, work.text_files("csv"), "csv", STOCK_ITEM
    )
    return union_inputs(
        *run_concurrently(
            spark, [partial(convert, fmt) for fmt in conversion.OUTPUT_FORMATS]
        )
    )


def convert_avro_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the depots backup from Avro to Parquet and back, and return both outputs."""
    work = Workspace(spark, data_dir)
    parquet_df = _convert_and_read(
        work, f"{work.stored_files('backup')}/**/depots.avro*", "avro", DEPOT, "parquet"
    )
    return union_inputs(
        parquet_df,
        _convert_and_read(work, work.path("parquet"), "parquet", DEPOT, "avro"),
    )


def convert_tree_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert one daily stock partition, then all partitions, and report on the incremental run."""
    work = Workspace(spark, data_dir)
    lake_dir = work.path("lake")
    convert = partial(
        conversion.convert_tree,
        spark,
        work.text_files("csv"),
        lake_dir,
        csv_columns=STOCK_COLUMNS,
    )
    convert("csv/day=2024-02-28/**/*.csv")
    incremental_run = convert("csv/**/*.csv")
    output_df = work.written_files(lake_dir, "parquet", "sku string")
    file_stats = output_df.groupBy(F.col("file_path").alias("out_path")).agg(
        F.count("*").alias("record_count"), F.min("sku").alias("min_sku")
    )
    return (
        incremental_run.join(file_stats, "out_path", "left")
        .select(*incremental_run.columns, "record_count", "min_sku")
        .fillna(0)
    )


def _hex_md5(root: str, path: str) -> Column:
    return F.lower(F.hex(F.unbase64(file_md5(root, F.col(path)))))


def compress_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gzip the uncompressed files and return each file's sizes and round-trip MD5 checksum."""
    work = Workspace(spark, data_dir)
    compressed_dir = work.path("packed")
    decompressed_dir = work.path("unpacked")
    input_dir = storage.join(work.stored_files("plain"), "plain")
    compressed_df = compression.compress_files(
        spark, input_dir, compressed_dir, work.path("failures.csv")
    )
    decompressed_df = compression.decompress_files(
        spark, compressed_dir, decompressed_dir, work.path("unreadable.csv")
    )
    file_stats = decompressed_df.select(
        F.col("file_path").alias("out_name"),
        F.col("out_bytes").alias("original_bytes"),
        _hex_md5(decompressed_dir, "out_name").alias("original_md5"),
    )
    return compressed_df.join(file_stats, "out_name").select(
        F.concat(F.lit("plain/"), "file_path").alias("file_path"),
        *file_stats.columns,
        F.col("out_bytes").alias("packed_bytes"),
    )


def decompress_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the input files and return each file's status and output metadata."""
    work = Workspace(spark, data_dir)
    input_dir = storage.join(work.stored_files("packed"), "packed")
    output_dir = work.path("unpacked")
    return compression.decompress_files(
        spark, input_dir, output_dir, work.path("failures.csv")
    ).select(
        F.concat(F.lit("packed/"), "file_path").alias("file_path"),
        F.coalesce("failure.step", F.lit("ok")).alias("outcome"),
        "out_name",
        F.col("out_bytes").alias("size_bytes"),
        _hex_md5(output_dir, "out_name").alias("md5"),
    )


def _document_files_path(work: Workspace) -> str:
    write_text(work.input("documents").select("text").dropna(), work.path("texts"))
    return work.path("texts")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ASCII words across all documents and return the output lines."""
    work = Workspace(spark, data_dir)
    words.word_count(spark, _document_files_path(work), work.path("counts"))
    parts = F.split("line", ": ")
    lines = work.written_files(work.path("counts"), "text", "line string")
    return lines.select(
        parts[0].alias("word"), parts[1].cast("long").alias("word_count"), "line"
    )


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Unicode words, word lengths and blank lines across all documents."""
    work = Workspace(spark, data_dir)
    return words.word_stats(
        spark, _document_files_path(work), work.path("counts"), "parquet"
    )


# DuckDB reference queries that the tests use to verify the plan results.

CHECK_CSV_HEADERS_SQL = """
SELECT split_part(file_path, '/', 1) AS folder, header, count(*) AS file_count,
    min(file_path) AS first_file, count(*) OVER (PARTITION BY folder) = 1 AS folder_ok
FROM (SELECT file_path, min_by(line, line_no) AS header FROM file_lines GROUP BY file_path)
WHERE folder IN ('csv', 'cards') GROUP BY folder, header
"""

COMBINE_JSON_LINES_SQL = """
SELECT file_path, count(*) AS line_count, string_agg(line, ',' ORDER BY line_no) AS combined
FROM file_lines WHERE file_path LIKE 'json/%' GROUP BY file_path
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS word_count, word || ': ' || count(*) AS line
FROM (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']+')) AS word FROM documents) GROUP BY word
"""

WORD_STATS_SQL = r"""
WITH words AS (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_'']+')) AS word FROM documents)
SELECT 'word' AS metric, word AS item, count(*) AS n FROM words GROUP BY word
UNION ALL
SELECT 'length', length(word)::VARCHAR, count(*) FROM words GROUP BY length(word)
UNION ALL
SELECT 'blank_lines', '', count(*) FROM (SELECT unnest(split(text, chr(10))) AS line FROM documents)
WHERE regexp_full_match(line, '[ \t\r]*')
"""
