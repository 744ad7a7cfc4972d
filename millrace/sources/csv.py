"""Readers for CSV files and their headers."""

from __future__ import annotations

import codecs
import io
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.codecs.compression import decompress
from millrace.functions.binary import decode_utf8_lossy
from millrace.functions.csv_text import Dialect
from millrace.operators.frames import local_frame, repartition_across_cores
from millrace.sources.inputs import scan_files, scan_matching
from millrace.sources.listing import list_files
from millrace.sources.patterns import FilePattern
from millrace.sources.text import as_lines, line_number_in_split, read_text

# A record with a quote still unclosed after this many characters is treated as malformed.
MAX_RECORD_CHARS = 64 << 20

# File signatures for each compression extension.
_MAGIC_BYTES = {
    ".gz": (b"\x1f\x8b",),
    ".bz2": (b"BZh",),
    ".deflate": (b"x\x01", b"x\x5e", b"x\x9c", b"x\xda"),
    ".zip": (b"PK\x03\x04",),
}
_LINE_PATTERN = re.compile(r"([^\r\n]*)(?:\r\n?|\n|\Z)")


def read_csv(
    spark: SparkSession,
    pattern: str,
    dialect: Dialect = Dialect(),
    schema: StructType | None = None,
) -> DataFrame:
    """Read trusted CSV with Spark's built-in parser, failing on a malformed record.

    Without a schema, all columns are strings. Spark auto-detects line endings and may normalize
    them inside quoted fields; ``jobs.csv_import.csv_files_to_table`` preserves them.
    """
    reader = spark.read.format("csv").options(
        header=dialect.header,
        sep=dialect.delimiter,
        quote=dialect.quote,
        escape=dialect.escape or dialect.quote,
        encoding=dialect.encoding,
        multiLine=dialect.multiline,
        mode="FAILFAST",
        # Quoted empty strings are null by default. Use a noncharacter that no field contains.
        nullValue="\uffff",
    )
    reader = reader.schema(schema) if schema else reader
    return scan_matching(spark, reader, FilePattern.parse(pattern)).select("record.*")


def read_csv_lines(spark: SparkSession, pattern: str, dialect: Dialect) -> DataFrame:
    """Like ``read_text``, but each ``line`` is a complete CSV record and headers are skipped."""
    if _is_splittable(dialect):
        return _decode_record_lines(read_text(spark, pattern), dialect)
    file_pattern = FilePattern.parse(pattern)
    return _read_unsplittable_records(
        list_files(spark, file_pattern), file_pattern.root, dialect
    )


def read_listed_csv(
    spark: SparkSession, root: str, paths: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Like ``read_csv_lines``, but for an explicit list of paths."""
    if _is_splittable(dialect):
        lines = as_lines(scan_files(spark, spark.read.format("text"), root, paths))
        return _decode_record_lines(lines, dialect)
    return _read_unsplittable_records(
        local_frame(spark, zip(paths), "file_path string"), root, dialect
    )


def _is_splittable(dialect: Dialect) -> bool:
    return not dialect.multiline and codecs.lookup(dialect.encoding).name in (
        "utf-8",
        "iso8859-1",
    )


def _decode_record_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Decode lines taken directly from a file scan and drop each file's header, if any."""
    if dialect.header:
        numbered = lines.withColumn("_number", line_number_in_split())
        lines = numbered.where(
            (F.col("split_start") > 0) | (F.col("_number") > 1)
        ).drop("_number")
    if codecs.lookup(dialect.encoding).name == "utf-8":
        return lines.withColumn("line", decode_utf8_lossy(F.col("line")))
    return lines.withColumn(
        "line", F.decode(F.col("line").cast("binary"), "ISO-8859-1")
    )


def _read_unsplittable_records(
    files: DataFrame, root: str, dialect: Dialect
) -> DataFrame:
    """Stream each file through a single task that only decodes it and finds record boundaries."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            location = storage.join(root, path)
            skip_rows = int(dialect.header)
            file_metadata = {
                "file_path": [path],
                "millis": [storage.modified_millis(location)],
            }
            chunks = _read_text_chunks(location, dialect.encoding, storage.CHUNK_BYTES)
            for records in filter(None, split_records(chunks, dialect)):
                lines = pa.array([records[skip_rows:]], pa.list_(pa.string()))
                yield pa.record_batch({**file_metadata, "lines": lines})
                skip_rows = 0

    chunks_df = repartition_across_cores(files).mapInArrow(
        read_files, "file_path string, millis long, lines array<string>"
    )
    return chunks_df.select(
        "file_path",
        F.timestamp_millis("millis").alias("file_time"),
        F.lit(0).cast("long").alias("split_start"),
        F.explode("lines").alias("line"),
    )


def split_records(chunks: Iterable[str], dialect: Dialect) -> Iterator[list[str]]:
    """Yield the list of records completed by each chunk of a file's text.

    A line with an unterminated quote is emitted as its own record, which will later fail field
    parsing. Splitting resumes on the next line.
    """
    pattern = _record_pattern(dialect) if dialect.multiline else _LINE_PATTERN
    buffer = ""
    for chunk in chain(chunks, [None]):
        buffer = buffer + (chunk or "")
        start = 0
        records = []
        while start < len(buffer):
            match = pattern.match(buffer, start)
            if match is None and (
                chunk is None or len(buffer) - start > MAX_RECORD_CHARS
            ):
                match = _LINE_PATTERN.match(buffer, start)
            if match is None or (chunk is not None and match.end() == len(buffer)):
                break
            records.append(match[1])
            start = match.end()
        buffer = buffer[start:]
        yield records


def _record_pattern(dialect: Dialect) -> re.Pattern:
    delimiter, quote, escape = map(
        re.escape, [dialect.delimiter, dialect.quote, dialect.escape or ""]
    )
    escaped = f"|{escape}." if escape else ""
    quoted = f"{quote}(?:[^{quote}{escape}]++|{quote}{quote}{escaped})*+{quote}"
    field = rf"(?:{quoted}|(?!{quote}))(?:[^{delimiter}{escape}\r\n]++{escaped})*+"
    return re.compile(rf"({field}(?:{delimiter}{field})*+)(?:\r\n?|\n|\Z)", re.DOTALL)


def _read_text_chunks(location: str, encoding: str, chunk_size: int) -> Iterator[str]:
    """Yield text chunks without a BOM, decompressing if the extension and magic bytes match."""
    extension = posixpath.splitext(location)[1]
    codec = codecs.lookup(encoding).name
    with storage.open_file(location) as source:
        is_compressed = source.read(4).startswith(_MAGIC_BYTES.get(extension, ()))
        source.seek(0)
        raw_chunks = iter(partial(source.read, chunk_size), b"")
        chunks = decompress(source, extension) if is_compressed else raw_chunks
        yield from codecs.iterdecode(
            chunks, "utf-8-sig" if codec == "utf-8" else codec, "replace"
        )


def read_headers(
    spark: SparkSession, pattern: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Return the ``header`` of each non-empty file, reading only the start of the file."""
    file_pattern = FilePattern.parse(pattern)
    header = read_first_line(file_pattern.root, F.col("file_path"), encoding)
    non_empty_files = list_files(spark, file_pattern).where(F.col("size_bytes") > 0)
    return repartition_across_cores(non_empty_files).select(
        "file_path", header.alias("header")
    )


def read_first_line(root: str, path: Column, encoding: str) -> Column:
    def read_line(file_path: str) -> str:
        chunks = _read_text_chunks(
            storage.join(root, file_path), encoding, io.DEFAULT_BUFFER_SIZE
        )
        return next(chain.from_iterable(split_records(chunks, Dialect())), "")

    def read_first_lines(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_line, paths.to_pylist()), pa.string())

    return F.arrow_udf(read_first_lines, "string").asNondeterministic()(path)


def get_distinct_headers(headers: DataFrame) -> DataFrame:
    """Return the distinct headers in each top-level directory and whether it has exactly one."""
    directory = F.regexp_extract("file_path", r"\A([^/]*)/", 1).alias("folder")
    distinct_headers = (
        headers.groupBy(directory, "header")
        .agg(F.count("*").alias("file_count"), F.min("file_path").alias("first_file"))
        .checkpoint()
    )
    consistency_df = distinct_headers.groupBy("folder").agg(
        (F.count("*") == 1).alias("folder_ok")
    )
    return distinct_headers.join(consistency_df, "folder")
