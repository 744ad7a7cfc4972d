"""Tests for file reads, writes, conversion and compression. Corrupt inputs are synthetic."""

import csv
import gzip
import io
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace import storage
from millrace.codecs.compression import DECOMPRESSORS, decompress
from millrace.functions.csv_text import Dialect
from millrace.jobs import compression, conversion, exports, generation, words
from millrace.jobs.audits import check_csv_headers
from millrace.jobs.csv_import import csv_files_to_table
from millrace.operators.failures import BadRecordError
from millrace.plans.files import DEPOT, STOCK_ITEM
from millrace.session import temporary_settings
from millrace.sinks.bulk_index import (
    BulkFileTarget,
    build_bulk_action,
    read_bulk_index,
    write_bulk_index,
)
from millrace.sinks.delivery import write_and_commit
from millrace.sinks.files import WindowedFileSink, write_time_partitioned
from millrace.sources.csv import split_records, read_csv, read_csv_lines
from millrace.sources.formats import read_avro, read_intact_avro, read_json
from millrace.sources.listing import list_files
from millrace.sources.patterns import FilePattern
from millrace.sources.text import add_line_numbers, read_text
from millrace.streaming.runs import Batch
from tests.builders import START, avro_file, minutes_after_start
from tests.helpers import rows
from tests.odd_rows import encode_depot


@pytest.fixture
def tiny_splits(spark):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        yield


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("*.csv", ["a+ b.csv"]),
        ("**/*.csv", ["a+ b.csv", "x=1/c.csv", "x=1/y/d.csv"]),
        ("*/?.csv", ["x=1/c.csv"]),
        ("x=1/y", ["d.csv", "e.txt"]),
        ("a+ b.csv", ["a+ b.csv"]),
    ],
)
def test_scans_and_listings_match_the_same_files(spark, scratch, pattern, expected):
    for name in ["a+ b.csv", "x=1/c.csv", "x=1/y/d.csv", "x=1/y/e.txt"]:
        scratch.lines(f"in [1]/{name}", "line")
    pattern = "file://" + scratch.path(f"in [1]/{pattern}")
    assert rows(read_text(spark, pattern), "file_path") == expected
    assert (
        rows(
            list_files(spark, FilePattern.parse(pattern), direct_folders=1), "file_path"
        )
        == expected
    )


@pytest.mark.usefixtures("tiny_splits")
def test_lines_are_numbered_and_headers_dropped_across_splits(spark, scratch):
    for name in "ab":
        scratch.lines(f"in/{name}", *map(str, range(1, 1001)))
    lines = read_text(spark, scratch.path("in")).checkpoint()
    assert lines.select("split_start").distinct().count() > 5
    assert rows(
        add_line_numbers(lines).groupBy(F.col("line") == F.col("line_no")).count()
    ) == [(True, 2000)]
    records = read_csv_lines(spark, scratch.path("in"), Dialect())
    assert rows(records, F.col("line").cast("int")) == sorted([*range(2, 1001)] * 2)


def test_csv_readers_respect_encoding_and_dialect(spark, scratch):
    dialect = Dialect(delimiter=";", encoding="ISO-8859-1")
    path = scratch.file("in.csv", 'id;name\n007;"é;""x"""\n'.encode("latin-1"))
    assert rows(read_csv(spark, path, dialect)) == [("007", 'é;"x"')]
    assert rows(read_csv_lines(spark, path, dialect), "line") == ['007;"é;""x"""']


def test_header_mismatch_raises_in_strict_mode(spark, scratch):
    scratch.file("in/day/1.csv", "a,b\r\n1,2")
    scratch.file("in/day/2.csv.gz", gzip.compress(b"a,b\n"))
    assert rows(
        check_csv_headers(spark, scratch.path("in"), strict=True), "file_count"
    ) == [2]
    scratch.file("in/day/3.csv", "a,B")
    with pytest.raises(ValueError, match="different headers"):
        check_csv_headers(spark, scratch.path("in"), strict=True)


def test_headers_are_read_regardless_of_file_extension(spark, scratch):
    for name in ("x.gz", "x.zip", "_x", ".x"):
        scratch.file(f"in/day/{name}", "a,b\n1,2")
    assert rows(
        check_csv_headers(spark, scratch.path("in")), "header", "file_count"
    ) == [("a,b", 4)]


@pytest.mark.parametrize("pattern", ["in", "in/**/*.txt*", "in/*/*"])
def test_read_text_reads_hidden_files_once_and_skips_markers(spark, scratch, pattern):
    names = [
        ".a/b.txt",
        "_a/_b.txt",
        "a/.b.txt",
        "a/_b.txt.gz",
        "a/_c=d.txt",
        "a/b.txt",
    ]
    markers = ["a/_SUCCESS", "a/.z.txt.crc", "a/.draft-1.txt", "_temporary/b.txt"]
    for name in names + markers:
        scratch.file(
            f"in/{name}", gzip.compress(name.encode()) if name.endswith(".gz") else name
        )
    lines = read_text(spark, scratch.path(pattern))
    expected = [
        (name, name, int(START.timestamp()) + i) for i, name in enumerate(names)
    ]
    assert rows(lines, "file_path", "line", F.unix_seconds("file_time")) == expected


def test_csv_import_preserves_line_breaks_and_dead_letters_bad_records(spark, scratch):
    dump = 'id;text\r\n1;"a\rb\r\n""c"";"\r\n2;\r\n3;5" \\n\r\nx;bad\r\n4;a;b\r\n5;"open\r\n6;last'
    path = scratch.file("in.csv", dump.encode("utf-16"))
    csv_files_to_table(
        spark, path, "Excel", "id long, text string", scratch.table(), ";", "UTF-16"
    )
    expected = [(1, 'a\rb\r\n"c";'), (2, None), (3, '5" \\n'), (6, "last")]
    assert scratch.stored("target", "id", "text") == expected
    rejected = scratch.stored("target_error_records", "file_path", "payloadString")
    assert rejected == [("in.csv", line) for line in ("4;a;b", '5;"open', "x;bad")]


def test_mysql_dialect_distinguishes_null_marker_from_text(spark, scratch):
    path = scratch.lines("in.tsv", "1\t\\N", "2\t", "3\t\\\\N", '4\t"\\t\\\\n\\r\\n')
    csv_files_to_table(
        spark, path, "MySQL", "id long, text string", scratch.table(), header=False
    )
    assert scratch.stored("target", "id", "text") == [
        (1, None),
        (2, ""),
        (3, "\\N"),
        (4, '"\t\\n\r\n'),
    ]


@pytest.mark.parametrize(
    ("dialect", "encoding"), [("Mine", "UTF-8"), ("Excel", "UTF-9")]
)
def test_unknown_dialects_and_encodings_are_rejected(spark, scratch, dialect, encoding):
    with pytest.raises(ValueError, match="Mine|UTF-9"):
        csv_files_to_table(
            spark, "nowhere", dialect, "id long", scratch.table(), encoding=encoding
        )


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_split_records_is_independent_of_chunk_boundaries(size):
    records = ['a,"b""\r\n,",c', "", '"",d"e', '"\n"']
    text = "\r\n".join(records)
    chunks = [text[offset : offset + size] for offset in range(0, len(text), size)]
    assert sum(split_records(chunks, Dialect.named("Default")), []) == records


def test_conversions_accept_named_dialects(spark, scratch):
    path = scratch.file(
        "in/a.csv", 'sku,label,price,qty,in_stock\r\na,"two\r\nlines",,,\r\n'
    )
    conversion.convert_files(
        spark, path, "csv", scratch.path("out"), "parquet", STOCK_ITEM, dialect="Excel"
    )
    conversion.convert_tree(
        spark, scratch.path("in"), scratch.path("tree"), dialect="Excel"
    )
    for output in ("out", "tree"):
        assert rows(spark.read.parquet(scratch.path(output)), "label") == [
            "two\r\nlines"
        ]


@pytest.mark.parametrize("extension", DECOMPRESSORS)
def test_decompress_propagates_storage_errors(extension):
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            if size != 1:
                raise ConnectionResetError
            return super().read(size)

    with pytest.raises(ConnectionResetError):
        list(decompress(FailingStream(bytes(99)), extension))


def test_commit_moves_files_in_tasks_above_direct_move_limit(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr("millrace.sinks.delivery.MAX_DIRECT_MOVES", 2)
    writer = spark.range(9, numPartitions=3).write
    paths = write_and_commit(
        scratch.path("out"), writer.parquet, place=lambda name: f"a/{name}"
    )
    assert sorted(paths) == sorted(storage.list_data_files(scratch.path("out")))
    assert spark.read.parquet(scratch.path("out/a")).count() == 9


def test_commit_tolerates_file_already_moved_by_failed_task(scratch):
    staged = []

    def write(folder):
        staged.append(storage.write_bytes(f"{folder}/a", b"x"))

    def move_before_commit(name):
        while staged:
            storage.move(staged.pop(), scratch.path(f"out/{name}"))
        return name

    assert write_and_commit(scratch.path("out"), write, place=move_before_commit) == [
        "a"
    ]
    assert list(storage.list_data_files(scratch.path("out"))) == ["a"]


def test_bulk_write_tasks_fill_files_and_commit_idempotently(
    spark, scratch, monkeypatch
):
    target = BulkFileTarget(scratch.path("bulk"), max_actions=7)
    document = F.to_json(F.struct("id"))
    actions = spark.range(90, numPartitions=3).select(
        build_bulk_action(document, F.lit("a"))
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    with monkeypatch.context() as patch, temporary_settings(spark, small_batch_conf):
        patch.delattr(storage, "list_folder")
        for _ in range(2):
            write_bulk_index(actions, target, Batch("s", 0))
    sizes = read_bulk_index(spark, target).groupBy("batch_id").count()
    assert rows(sizes, "count") == [2] * 3 + [7] * 12


def test_read_json_enforces_required_fields(spark, scratch):
    path = scratch.lines("in.json", {"x": 1, "more": 2}, {"yz": {"y": 1.5}})
    assert rows(read_json(spark, path, "x long, yz struct<y double>"), "x", "yz.y") == [
        (1, None),
        (None, 1.5),
    ]
    with pytest.raises(PySparkException, match="x is required"):
        read_json(spark, path, "x long not null").collect()


def test_storage_join_rejects_path_traversal():
    for name in ("../x", "/x", "a/../../x"):
        with pytest.raises(ValueError):
            storage.join("folder", name)


def test_interrupted_commit_resumes_without_duplicates(scratch):
    def write(folder):
        for name in "ab":
            storage.write_bytes(f"{folder}/{name}{storage.unique_name()}", b"x")

    def fail_on_b(name):
        return {"a": name}[name[0]]

    with pytest.raises(KeyError):
        write_and_commit(scratch.path("out"), write, Batch("s", 0), fail_on_b)
    for _ in range(2):
        write_and_commit(scratch.path("out"), write, Batch("s", 0))
    assert sorted(name[0] for name in storage.list_data_files(scratch.path("out"))) == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "grain, folders",
    [
        ("monthly", ["year=2024/month=2", "year=2024/month=3"]),
        (
            "hourly",
            ["year=2024/month=2/day=29/hour=23", "year=2024/month=3/day=1/hour=0"],
        ),
    ],
)
def test_time_partitions_are_listed_with_one_file_each(scratch, grain, folders):
    df = scratch.frame(
        "at timestamp",
        minutes_after_start(0),
        minutes_after_start(1),
        minutes_after_start(3),
    )
    partitions = write_time_partitioned(df, scratch.path("out"), "at", grain, "avro")
    assert rows(partitions, "location", "month", "file_count") == [
        (scratch.path(f"out/{folder}"), month, 1)
        for month, folder in enumerate(folders, 2)
    ]


def test_bulk_files_respect_action_and_byte_limits(spark, scratch):
    target = BulkFileTarget(scratch.path("bulk"), max_actions=10, max_bytes=2000)
    documents = [
        json.dumps({"text": "x" * size})
        for size in [5] * 25 + [300] * 12 + [900, 900, 900, 5000]
    ]
    actions = (
        scratch.frame("doc string", *documents)
        .coalesce(1)
        .select(build_bulk_action(F.col("doc"), F.lit("A")))
    )
    write_bulk_index(actions, target)
    output_df = read_bulk_index(spark, target)
    assert rows(output_df, "document") == sorted(documents)
    sizes = {
        name: entry.size
        for name, entry in storage.list_data_files(target.location).items()
    }
    counts = dict(output_df.groupBy("batch_id").count().collect())
    assert max(counts.values()) == 10
    assert all(sizes[name] <= 2000 or count == 1 for name, count in counts.items())


def test_decompression_failures_are_reported_and_leave_no_output(spark, scratch):
    for name, content in {
        "good.gz": gzip.compress(b"x"),
        "cut, off.gz": gzip.compress(b"x")[:-1],
        "plain": b"x",
    }.items():
        scratch.file(f"in/{name}", content)
    compression.decompress_files(
        spark, scratch.path("in"), scratch.path("out"), scratch.path("failed.csv")
    )
    assert [path.name for path in Path(scratch.path("out")).iterdir()] == ["good"]
    failures = csv.DictReader(Path(scratch.path("failed.csv")).read_text().splitlines())
    assert [row["Filename"] for row in failures if row["Error"]] == [
        "cut, off.gz",
        "plain",
    ]


def test_conversion_validates_formats_and_fails_on_bad_records_in_strict_mode(
    spark, scratch
):
    path = scratch.lines("in.csv", "header", "a,b,1,2,true", "a,b,n/a,2,true")
    output = scratch.path("out")
    for formats in [("avro", "avro"), ("xml", "avro"), ("avro", "csv")]:
        with pytest.raises(ValueError, match="format must be"):
            conversion.convert_files(
                spark, path, formats[0], output, formats[1], STOCK_ITEM
            )
    with pytest.raises(BadRecordError, match="bad price"):
        conversion.convert_files(spark, path, "csv", output, "avro", STOCK_ITEM)
    assert not storage.exists(output)
    conversion.convert_files(
        spark, path, "csv", output, "avro", STOCK_ITEM, scratch.path("bad")
    )
    assert rows(read_avro(spark, output)) == [("a", "b", 1.0, 2, True)]
    assert rows(spark.read.json(scratch.path("bad")), "line") == ["a,b,n/a,2,true"]


def test_mixed_format_tree_is_converted_file_by_file(spark, scratch):
    scratch.lines("in/a/one.csv", "x,y", "2,b", "1,a")
    scratch.lines("in/a/two.csv", "z")
    scratch.lines("in/b/three.json", {"n": [1]})
    scratch.file("in/four.avro", avro_file(DEPOT, [encode_depot(4)]))
    scratch.file("in/notes.txt", "left alone")
    source = scratch.path("in")
    target = scratch.path("out")
    conversion.convert_tree(spark, source, target)
    assert {
        name: pq.read_table(f"{target}/{name}").to_pydict()
        for name in storage.list_data_files(target)
    } == {
        "a/one.parquet": {"x": ["2", "1"], "y": ["b", "a"]},
        "a/two.parquet": {"z": []},
        "b/three.parquet": {"n": [[1]]},
        "four.parquet": {"depot_id": [4], "label": [""], "opened_on": [None]},
    }
    conversion.convert_tree(spark, target, scratch.path("back"), "b/*", "avro")
    assert rows(read_avro(spark, scratch.path("back/b/three.avro"))) == [[1]]


def test_existing_outputs_follow_skip_fail_and_overwrite_modes(spark, scratch):
    scratch.lines("in/one.csv", "x", "1")
    output = Path(scratch.file("out/one.parquet", "earlier"))
    source = scratch.path("in")
    target = scratch.path("out")
    assert rows(conversion.convert_tree(spark, source, target), "action") == ["skipped"]
    with pytest.raises(FileExistsError):
        conversion.convert_tree(spark, source, target, existing="fail")
    assert output.read_text() == "earlier"
    conversion.convert_tree(spark, source, target, existing="overwrite")
    assert pq.read_table(output).to_pydict() == {"x": ["1"]}


def test_csv_export_writes_schema_file(spark, scratch):
    source = scratch.frame(
        "text string, at timestamp", ("", minutes_after_start(0)), (None, None)
    )
    exports.table_to_csv(spark, source, scratch.path("out"), shards=1)
    assert rows(read_text(spark, scratch.path("out/*.csv")), "line") == [
        '"","2024-02-29T23:57:00.000000Z"',
        ",",
    ]
    assert storage.read_json(scratch.path("out/schema.json")) == {
        "text": "string",
        "at": "timestamp",
    }


def test_tfrecord_export_rejects_unsupported_column_types(spark, scratch):
    with pytest.raises(ValueError, match="cannot hold decimal"):
        exports.table_to_tfrecords(
            spark, scratch.frame("id decimal(5,2)"), "id", scratch.path("out")
        )


def test_generated_records_are_written_to_topics_and_sharded_files(spark, scratch):
    template = scratch.file("template", '{"n": {{integer(7, 7)}}}')
    generation.generate(spark, template, 2, scratch.topic("out"))
    assert rows(scratch.published("out"), "text") == ['{"n":7}'] * 2
    generation.generate(
        spark, template, 99, WindowedFileSink(scratch.path("files"), shards=2)
    )
    assert read_text(spark, scratch.path("files")).count() == 99
    assert len(storage.list_data_files(scratch.path("files"))) <= 2


def test_words_and_blank_lines_are_counted(spark, scratch):
    path = scratch.lines("in.txt", "", "hello world", "hello", " ")
    assert words.word_count(spark, path, scratch.path("out")) == 2
    assert rows(read_text(spark, scratch.path("out")), "line") == [
        "hello: 2",
        "world: 1",
    ]
    with pytest.raises(ValueError, match="output format"):
        words.word_stats(spark, path, scratch.path("stats"), "xml")


@pytest.mark.usefixtures("tiny_splits")
def test_conversion_preserves_record_order(spark, scratch):
    numbers = [str(number) for number in range(2000)]
    scratch.lines("in/long.csv", "n", *numbers)
    conversion.convert_tree(spark, scratch.path("in"), scratch.path("out"))
    assert pq.read_table(scratch.path("out/long.parquet")).to_pydict() == {"n": numbers}


def test_corrupt_avro_files_are_reported_and_yield_no_records(spark, scratch):
    contents = {
        "good": avro_file(DEPOT, [encode_depot(1)], [encode_depot(2)]),
        "cut": avro_file(DEPOT, [encode_depot(3)], [encode_depot(4)])[:-17],
        "short": avro_file(DEPOT, [encode_depot(5), encode_depot(6)[:1]]),
        "surplus": avro_file(DEPOT, [encode_depot(7) + encode_depot(8)]),
        "other": avro_file({"type": "record", "name": "depots", "fields": []}, [b""]),
    }
    for name, content in contents.items():
        scratch.file(f"in/{name}", content)
    records, corrupt_files = read_intact_avro(spark, scratch.path("in"), DEPOT)
    assert rows(corrupt_files, "file_path") == sorted(contents.keys() - {"good"})
    assert rows(records, "depot_id") == [1, 2]
