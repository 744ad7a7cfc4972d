"""Read and write deterministic WARC archives, byte-identical regardless of cluster or row order."""

from __future__ import annotations

import hashlib
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace import storage
from millrace.functions.columns import column, deterministic_uniform
from millrace.llm import warc_records
from millrace.llm.documents import text_or_empty
from millrace.llm.scratch import ScratchSpace, configure
from millrace.operators.frames import repartition_across_cores, union_inputs

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "size": pa.int64(),
        "sha256": pa.string(),
        "records": pa.int64(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)
_COMMIT_FILE = "archive.json"
_SORT_KEY = ["url", "page_id", "digest"]
_SAMPLES_PER_SHARD = 20
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages as gzipped WARC files, globally sorted by URL and id.

    Pages are range-partitioned into shards of about ``shard_bytes`` of payload, or into about
    ``min_shards`` shards if that is more. Within a shard, the writer rolls over to a new file before
    exceeding ``max_file_bytes`` compressed; an oversized record gets its own file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. Every row produces one record,
    including duplicate rows, one of which is the response. A null payload is treated as empty, a
    null or empty URL becomes ``about:blank``, null ids sort first, other columns are dropped, and
    empty input produces an empty archive. All records use ``date`` as their WARC-Date.
    """

    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int = 100 << 20
    shard_bytes: int = 1 << 30
    min_shards: int = 16
    min_revisit_bytes: int = 0
    compression_level: int = 5
    id_col: str = "page_id"
    url_col: str = "url"
    payload_col: str = "html"

    def write(self, pages: DataFrame, folder: str) -> None:
        """Write an archive, or raise ``FileExistsError`` if the folder contains a committed one.

        Each file gets its final name only once complete, and task retries write identical bytes.
        The manifest is written after the data files, and the ``archive.json`` commit marker last.
        """
        if storage.exists(storage.join(folder, _COMMIT_FILE)):
            raise FileExistsError(f"{folder} already holds an archive")
        url = F.coalesce(
            F.nullif(column(self.url_col), F.lit("")), F.lit("about:blank")
        )
        records = pages.select(
            url.alias("url"),
            column(self.id_col).cast("long").alias("page_id"),
            text_or_empty(self.payload_col).cast("binary").alias("payload"),
        ).withColumn("digest", F.unhex(F.sha2("payload", 256)))

        with ScratchSpace(pages.sparkSession) as scratch:
            index = scratch.write(
                records.select(*_SORT_KEY, F.length("payload").alias("size"))
            )
            bounds = self._range_bounds(index)
            # Sort dedup metadata rows just before their pages, so payloads are shuffled only once.
            rows = union_inputs(records, self._responses(index))
            rows = rows.withColumn(
                "shard", _range_partition_id(F.struct("url", "page_id"), bounds)
            )
            rows = rows.repartitionById(len(bounds) + 1, "shard")
            rows = rows.sortWithinPartitions(*_SORT_KEY, F.col("response").isNull())
            files = rows.mapInArrow(
                partial(self._write_shards, folder), from_arrow_schema(_MANIFEST_SCHEMA)
            )
            manifest = f"manifest-{storage.unique_name()}"
            files.write.json(storage.join(folder, manifest))
        storage.write_json(storage.join(folder, _COMMIT_FILE), {"manifest": manifest})

    def _responses(self, index: DataFrame) -> DataFrame:
        """Map each page with a duplicated payload to its canonical ``response`` page."""
        eligible = index.where(F.col("size") >= self.min_revisit_bytes)
        response = F.max(F.struct("page_id", "url")).alias("response")
        by_digest = eligible.groupBy("digest").agg(
            response, F.count("*").alias("copies")
        )
        return index.join(by_digest.where("copies > 1"), "digest").select(
            *_SORT_KEY, "response"
        )

    def _range_bounds(self, index: DataFrame) -> list[str]:
        """Return the range partition boundaries as JSON-encoded keys.

        Spark's range partitioner samples differently on each run. This samples deterministically
        by key hash, with probability proportional to page size, giving a few rows per range.
        """
        total = index.agg(F.sum(F.col("size") + 1)).first()[0] or 1
        n_samples = _SAMPLES_PER_SHARD * max(
            self.min_shards, math.ceil(total / self.shard_bytes)
        )
        probability = (F.col("size") + 1) * (n_samples / total)
        sampled = index.where(
            deterministic_uniform(F.col("url"), F.col("page_id")) < probability
        )
        keys = sampled.select(F.struct("url", "page_id").alias("key")).distinct()
        ranked = keys.withColumn("rank", F.row_number().over(Window.orderBy("key")))
        bounds = ranked.where(F.col("rank") % _SAMPLES_PER_SHARD == 0)
        return [
            key for _, key in sorted(bounds.select("rank", F.to_json("key")).collect())
        ]

    def _write_shards(
        self, folder: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, pages in groupby(rows, itemgetter("shard")):
            files = self._roll_files(folder, shard, self._packed_records(pages))
            yield pa.RecordBatch.from_pylist(list(files), _MANIFEST_SCHEMA)

    def _roll_files(
        self, folder: str, shard: int, records: Iterator[tuple[str, bytes]]
    ) -> Iterator[dict]:
        url, record = next(records)
        for file_index in count():
            name = f"part-{shard:06d}-{file_index:05d}.warc.gz"
            warcinfo = self._file_info(name)
            entry = {
                "file": name,
                "size": len(warcinfo),
                "records": 0,
                "first_url": url,
            }
            checksum = hashlib.sha256(warcinfo)
            with storage.create_file(storage.join(folder, name)) as target:
                target.write(warcinfo)
                while record and (
                    not entry["records"]
                    or entry["size"] + len(record) <= self.max_file_bytes
                ):
                    target.write(record)
                    checksum.update(record)
                    entry["size"] += len(record)
                    entry["records"] += 1
                    entry["last_url"] = url
                    url, record = next(records, ("", b""))
            yield entry | {"sha256": checksum.hexdigest()}
            if not record:
                return

    def _packed_records(self, rows: Iterable[dict]) -> Iterator[tuple[str, bytes]]:
        for (url, page_id, digest), group in groupby(rows, itemgetter(*_SORT_KEY)):
            page = response = {"page_id": page_id, "url": url}
            counter = count()
            for row in group:
                if row["response"] is not None:
                    response = row["response"]
                    continue
                copy_idx, payload = next(counter), row["payload"]
                headers = self._page_headers(
                    page, _make_record_id(page, digest, copy_idx), payload
                )
                block = warc_records.build_http_header(len(payload))
                if response == page and (
                    copy_idx == 0 or len(payload) < self.min_revisit_bytes
                ):
                    block += payload
                else:
                    headers |= self._revisit_headers(
                        response, _make_record_id(response, digest, 0)
                    )
                yield url, warc_records.pack(headers, block, self.compression_level)

    def _page_headers(
        self, page: dict, record_id: str, payload: bytes
    ) -> dict[str, str]:
        return {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_uri(page),
            "WARC-Page-ID": _format_page_id(page),
            "WARC-Payload-Digest": warc_records.digest(payload),
            "Content-Type": "application/http; msgtype=response",
        }

    def _revisit_headers(self, response: dict, record_id: str) -> dict[str, str]:
        return {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": _encode_uri(response),
            "WARC-Refers-To-Date": self.date,
            "WARC-Refers-To-Page-ID": _format_page_id(response),
        }

    def _file_info(self, name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date} {name}').urn}>",
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        fields = b"software: millrace\r\nformat: WARC File Format 1.1\r\n"
        return warc_records.pack(headers, fields, self.compression_level)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file of a committed archive with its size, checksum, record count and URL range."""
    manifest = storage.read_json(storage.join(folder, _COMMIT_FILE))["manifest"]
    reader = configure(spark).read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
    return reader.json(storage.join(folder, manifest))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive as one row per response or revisit. Any corruption fails the job.

    A revisit has a null ``payload``, with the length and digest of the payload it ``refers_to``.
    """
    files = repartition_across_cores(read_manifest(spark, folder), "file")
    return files.mapInArrow(
        partial(_read_files, folder), from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for offset, headers, block in warc_records.unpack(
            _read_verified_chunks(folder, entry)
        ):
            if headers["WARC-Type"] != "warcinfo":
                rows.append(
                    _parse_page(headers, block)
                    | {"file": entry["file"], "offset": offset}
                )
                buffered_bytes += len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_verified_chunks(folder: str, entry: dict) -> Iterator[bytes]:
    checksum = hashlib.sha256()
    with storage.open_file(storage.join(folder, entry["file"])) as source:
        for chunk in storage.read_chunks(source):
            checksum.update(chunk)
            yield chunk
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} differs from its manifest")


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    size, payload = warc_records.parse_http_payload(block)
    digest = headers["WARC-Payload-Digest"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), warc_records.digest(payload)) != (size, digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    page_id = headers["WARC-Page-ID"]
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha1:"),
        "refers_to": int(refers_to) if refers_to else None,
        "payload": payload if is_response else None,
    }


def _range_partition_id(key: Column, bounds: list[str]) -> Column:
    """Count the sorted bounds that are less than or equal to the key, using binary search."""
    keys = F.from_json(
        F.lit(f"[{','.join(bounds)}]"), "array<struct<url string, page_id long>>"
    )
    steps = [1 << power for power in reversed(range(len(bounds).bit_length() + 1))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(keys, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _make_record_id(page: dict, digest: bytes, copy_idx: int) -> str:
    name = f"{page['url']} {_format_page_id(page)} {digest.hex()} {copy_idx}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_uri(page: dict) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in the page URL."""
    return quote(page["url"], safe=string.punctuation)


def _format_page_id(page: dict) -> str:
    return "" if page["page_id"] is None else str(page["page_id"])
