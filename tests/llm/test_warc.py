import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.llm.warc import WarcWriter, read_manifest, read_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including a fake WARC record in a payload and a header injected into a URL.
ROWS = [
    *(
        (n, f"http://example.org/{n * 37 % 101}", generate_text(n % 150, 100))
        for n in range(200)
    ),
    *((300 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (
        400,
        "http://example.org/é\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (-1, "", generate_text(1000, 400_000)),
]


def expected_records(rows):
    response_ids = {html or "": page_id for page_id, _, html in sorted(rows)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = response_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_archives(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_round_trip_sorts_pages_and_limits_file_size(spark, tmp_path):
    WarcWriter(max_file_bytes=8000, min_shards=200).write(
        table(spark, ROWS, PAGE_SCHEMA), str(tmp_path)
    )

    records = read_warc(spark, str(tmp_path)).orderBy("file", "offset").collect()
    actual = {
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    }
    assert actual == set(expected_records(ROWS))
    assert [r.page_id for r in records] == [
        n for _, n in sorted((url or "about:blank", n) for n, url, _ in ROWS)
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    assert all(
        r.payload == (None if r.refers_to else payloads[r.page_id]) for r in records
    )

    manifest = read_manifest(spark, str(tmp_path)).collect()
    files = read_archives(tmp_path)
    assert {entry.file: entry.size for entry in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert all(entry.size <= 8000 or entry.records == 1 for entry in manifest)
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)

    decompressed = gzip.decompress(b"".join(files.values()))
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", decompressed)
    assert len(record_ids) == len(set(record_ids)) == len(ROWS) + len(files)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) <= set(record_ids)


def test_output_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    writer = WarcWriter(max_file_bytes=5000)
    rows = ROWS[:-1]
    writer.write(table(spark, rows, PAGE_SCHEMA), str(tmp_path / "a"))
    writer.write(
        table(spark, rows[::-1], PAGE_SCHEMA).repartition(7), str(tmp_path / "b")
    )
    assert read_archives(tmp_path / "a") == read_archives(tmp_path / "b") != {}


def test_handles_duplicates_null_ids_small_payloads_and_extra_columns(spark, tmp_path):
    rows = [
        (1, "u", "long"),
        (1, "u", "long"),
        (None, "u", "long"),
        (1, "u", "x"),
        (1, "u", "x"),
        (2, "v", "x"),
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["digest", "shard", "payload"], F.lit(1))
    )
    WarcWriter(min_revisit_bytes=2).write(pages_df, str(tmp_path))

    actual_df = read_warc(spark, str(tmp_path)).select(
        "payload_bytes", "page_id", "refers_to"
    )
    expected = [
        (1, 1, None),
        (1, 1, None),
        (1, 2, None),
        (4, None, 1),
        (4, 1, None),
        (4, 1, 1),
    ]
    assert actual_df.orderBy(actual_df.columns).collect() == expected


def test_empty_archive_is_committed_and_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    WarcWriter().write(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        WarcWriter().write(table(spark, ROWS, PAGE_SCHEMA), str(tmp_path))


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    (tmp_path / "part-999999-00000.warc.gz").write_bytes(b"left by a failed run")
    WarcWriter().write(table(spark, ROWS[:3], PAGE_SCHEMA), str(tmp_path))
    records = read_warc(spark, str(tmp_path)).collect()
    assert len(records) == 3

    # Simulate corruption by truncating the file at a record boundary.
    path = tmp_path / records[-1].file
    path.write_bytes(path.read_bytes()[: records[-1].offset])
    with pytest.raises(PythonException, match="differs from its manifest"):
        read_warc(spark, str(tmp_path)).collect()
