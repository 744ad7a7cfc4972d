"""Reference models for the plans that read files."""

import base64
import bz2
import gzip
import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import groupby

from millrace.plans import backup, files, ingest, messaging, privacy, search
from tests.models.messages import Cursor
from tests.models.support import (
    EPOCH,
    Misfit,
    Row,
    cells,
    to_hex,
    model_of,
    number,
    only,
    parse,
    parse_object,
    strict,
    require_string_list,
)

STOCK_HEADER = "sku,label,price,qty,in_stock"


def group_lines_by_file(data, *prefixes):
    return {
        path: [row.line for row in rows]
        for path, rows in groupby(data.lines(*prefixes), lambda row: row.file_path)
    }


def md5(content):
    return base64.b64encode(hashlib.md5(content).digest()).decode()


@model_of(ingest)
def text_files_to_table(data):
    log_pattern = (
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ) ([^ ]*) ([^ ]*) (\d{3}) (\d{1,18}|-)"
    )
    for row in data.lines("access/"):
        if match := re.fullmatch(log_pattern, row.line, re.ASCII):
            timestamp, method, path, status, size = match.groups()
            with suppress(ValueError):
                yield (
                    datetime.fromisoformat(timestamp),
                    method,
                    path,
                    int(status),
                    None if size == "-" else int(size),
                )


def parse_ticket_fields(line):
    ticket = strict(parse(line), dict, required=True)
    return (
        strict(ticket.get("ticket_id"), int, required=True),
        strict(ticket.get("title"), str),
        strict(ticket.get("hours"), float),
    )


@model_of(ingest)
def text_file_stream_to_table(data):
    for row in data.lines("json/"):
        try:
            fields, ticket = parse_ticket_fields(row.line), parse(row.line)
            owner = strict(ticket.get("owner"), dict) or {}
            yield (
                True,
                *fields,
                strict(owner.get("name"), str),
                strict(owner.get("team"), str),
                require_string_list(ticket.get("labels")),
                None,
            )
        except Misfit:
            yield False, *[None] * 6, row.line


@model_of(messaging, free=["message_id"])
def text_file_stream_to_messages(data):
    return [(row.line,) for row in data.lines("access/")]


@model_of(messaging, free=["message_id"])
def text_files_to_messages(data):
    for path, content in data.files("plain/").items():
        if path.endswith(".log"):
            yield from [
                (line.decode(errors="replace"),) for line in content.splitlines()
            ]


def unzip(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return b"".join(map(archive.read, archive.infolist()))


def decompress_streams(decompressor_factory, content, several=True):
    decompressor = decompressor_factory()
    decompressed = decompressor.decompress(content)
    if not decompressor.eof or (decompressor.unused_data and not several):
        raise EOFError
    return decompressed + (
        decompressor.unused_data
        and decompress_streams(decompressor_factory, decompressor.unused_data)
    )


def unpacked(data):
    codecs = {
        "gz": gzip.decompress,
        "bz2": lambda content: decompress_streams(bz2.BZ2Decompressor, content),
        "deflate": lambda content: decompress_streams(
            zlib.decompressobj, content, several=False
        ),
        "zip": unzip,
    }
    for path, content in data.files("packed/").items():
        codec = codecs.get(path.rpartition(".")[2])
        try:
            yield (
                (path, "ok", codec(content))
                if codec and content
                else (path, "malformed" if codec else "unknown_extension", b"")
            )
        except (EOFError, OSError, ValueError, zlib.error, zipfile.BadZipFile):
            yield path, "malformed", b""


@model_of(files)
def decompress_files(data):
    source_by_target = {}
    for path, status, content in sorted(unpacked(data)):
        target_path = path.removeprefix("packed/").rpartition(".")[0]
        if status == "ok" and source_by_target.setdefault(target_path, path) != path:
            status = "name_clash"
        output = target_path, len(content), hashlib.md5(content).hexdigest()
        yield path, status, *(output if status == "ok" else [None] * 3)


@model_of(ingest)
def compressed_files_to_table(data):
    for path, _, content in unpacked(data):
        for line in content.split(b"\n"):
            with suppress(Misfit):
                yield path, *parse_ticket_fields(line)


@model_of(files, free=["packed_bytes"])
def compress_files(data):
    for path, content in data.files("plain/").items():
        yield (
            path,
            path.removeprefix("plain/") + ".gz",
            len(content),
            hashlib.md5(content).hexdigest(),
        )


@model_of(files)
def check_csv_headers(data):
    for directory in ("csv", "cards"):
        paths_by_header = defaultdict(list)
        for path, lines in group_lines_by_file(data, f"{directory}/").items():
            paths_by_header[lines[0]].append(path)
        yield from [
            (directory, header, len(paths), min(paths), len(paths_by_header) == 1)
            for header, paths in paths_by_header.items()
        ]


@model_of(files)
def combine_json_lines(data):
    return [
        (path, len(lines), ",".join(lines))
        for path, lines in group_lines_by_file(data, "json/").items()
    ]


@model_of(files)
def convert_csv_files(data):
    for row in data.lines("csv/"):
        if row.line_no > 1 and len(record := cells(row.line) or []) >= 5:
            sku, label, price, qty, in_stock = [cell or None for cell in record[:5]]
            with suppress(Misfit):
                typed_values = (
                    price and number(price, float),
                    qty and number(qty, int, 32),
                    in_stock and in_stock.lower() == "true",
                )
                yield from [
                    (file_format, sku or "", label, *typed_values)
                    for file_format in ("avro", "parquet")
                ]


@model_of(files)
def convert_tree_incremental(data):
    for path, lines in group_lines_by_file(data, "csv/").items():
        if path.endswith(".csv"):
            skus = [
                record[0] for record in map(cells, lines[1:]) if len(record or []) == 5
            ]
            action = (
                "skipped" if path.startswith("csv/day=2024-02-28/") else "converted"
            )
            yield (
                path,
                path.removesuffix("csv") + "parquet",
                action,
                len(skus),
                min(skus, default=None),
            )


@model_of(search)
def csv_to_search_index(data):
    for header, *lines in group_lines_by_file(data, "csv/").values():
        for line in filter(None, lines if header == STOCK_HEADER else []):
            record = cells(line) or []
            yield (
                (True, *record[:5], None)
                if len(record) >= 5
                else (False, *[None] * 5, line)
            )


@model_of(privacy, free=["card_token"])
def deidentify_csv_stream(data):
    for row in data.lines("cards/"):
        filename_match = re.fullmatch(r".*/(\w+)\.csv", row.file_path, re.ASCII)
        if (
            filename_match
            and row.line_no > 1
            and len(record := cells(row.line) or []) == 4
        ):
            yield (
                row.file_path,
                row.line_no,
                filename_match[1],
                record[0][:1].ljust(len(record[0]), "*"),
                "[REDACTED]",
                record[3],
            )


@model_of(privacy, free=["text", "finding_count", "finding_kinds"])
def deidentify_by_inspection(data):
    return [(row.doc_id,) for row in data.documents]


@model_of(files)
def word_count(data):
    counts = Counter(
        word
        for row in data.documents
        for word in re.findall("[a-zA-Z']+", row.text or "")
    )
    return [(word, count, f"{word}: {count}") for word, count in counts.items()]


@model_of(files)
def word_stats(data):
    lines = [
        line
        for row in data.documents
        if row.text is not None
        for line in row.text.split("\n")
    ]
    words = [word for line in lines for word in re.findall(r"[\w']+", line)]
    yield from [("word", *count) for count in Counter(words).items()]
    yield from [
        ("length", *count)
        for count in Counter(str(len(word)) for word in words).items()
    ]
    yield "blank_lines", "", sum(not line.strip(" \t\r") for line in lines)


@model_of(backup)
def build_file_manifest(data):
    for directory in ("plain", "packed"):
        for position, (path, content) in enumerate(
            sorted(data.files(f"{directory}/").items())
        ):
            yield directory, path.partition("/")[2], position, md5(content)


def parse_list_entries(content, list_key, *fields):
    entries = strict((parse_object(content) or {}).get(list_key), list, required=True)
    return [
        [
            strict((only(entry, dict) or {}).get(field), str, required=True)
            for field in fields
        ]
        for entry in entries
    ]


@model_of(backup)
def verify_backup_checksums(data):
    backup_files = data.files("backup/")
    for path, manifest in backup_files.items():
        if match := re.fullmatch(r"backup/([^/]*)/([^/]*)-manifest\.json", path):
            try:
                for name, checksum in parse_list_entries(
                    manifest, "files", "name", "md5"
                ):
                    if (
                        content := backup_files.get(f"backup/{match[1]}/{name}")
                    ) is None:
                        yield *match.groups(), name, "missing", None
                    else:
                        yield (
                            *match.groups(),
                            name,
                            "ok" if md5(content) == checksum else "mismatch",
                            len(content),
                        )
            except Misfit:
                yield *match.groups(), None, "bad_manifest", None


def read_avro_records(content):
    """Decode the records of an Avro container file with integer and string fields."""
    cursor, header, records = Cursor(content), {}, []
    if cursor.take(4) != b"Obj\1":
        raise Misfit("no container")
    while count := cursor.zigzag():
        header.update((cursor.text(), cursor.text()) for _ in range(count))
    sync_marker = cursor.take(16)
    while cursor.rest:
        count, raw = cursor.zigzag(), cursor.take(cursor.zigzag())
        block = Cursor(
            zlib.decompress(raw, -15) if header["avro.codec"] == "deflate" else raw
        )
        for _ in range(count):
            records.append(Row())
            for field in parse(header["avro.schema"])["fields"]:
                field_type = (
                    field["type"][block.zigzag()]
                    if isinstance(field["type"], list)
                    else field["type"]
                )
                records[-1][field["name"]] = {
                    "null": type(None),
                    "string": block.text,
                }.get(field_type, block.zigzag)()
        if cursor.take(16) != sync_marker:
            raise Misfit("no marker")
    return records


@model_of(files)
def convert_avro_parquet(data):
    for path, content in data.files("backup/").items():
        if path.rpartition("/")[2].startswith("depots.avro"):
            with suppress(Misfit, LookupError, zlib.error):
                rows = [
                    record.pick("depot_id label opened_on")
                    for record in read_avro_records(content)
                ]
                yield from [
                    (file_format, *row)
                    for file_format in ("parquet", "avro")
                    for row in rows
                ]


def restored_rows(table, content):
    for row in read_avro_records(content):
        if table == "depots":
            yield (
                table,
                row.depot_id,
                row.depot_id,
                row.label,
                row.opened_on and date.fromisoformat(row.opened_on),
                None,
                None,
            )
        else:
            checked_at = (
                None
                if row.checked_at is None
                else EPOCH + timedelta(microseconds=row.checked_at)
            )
            yield table, row.bin_id, row.depot_id, None, None, row.slots, checked_at


def restore(data):
    """Return the rows of valid backups, keyed by file path, and the names of rejected backups."""
    backup_files = data.files("backup/")
    rows_by_path = {}
    rejected_backups = []
    for export_path in filter(
        re.compile(r"backup/[^/]*/export\.json").fullmatch, backup_files
    ):
        backup_dir = export_path.removesuffix("export.json")
        staged_rows = {}
        try:
            for table, manifest in parse_list_entries(
                backup_files[export_path], "tables", "name", "manifestFile"
            ):
                for name, checksum in parse_list_entries(
                    backup_files[backup_dir + manifest], "files", "name", "md5"
                ):
                    if md5(backup_files[backup_dir + name]) != checksum:
                        raise Misfit(name)
                    staged_rows[backup_dir + name] = list(
                        restored_rows(table, backup_files[backup_dir + name])
                    )
            rows_by_path |= staged_rows
        except (ValueError, LookupError, zlib.error):
            rejected_backups.append(backup_dir.split("/")[1])
    return rows_by_path, rejected_backups


@model_of(backup, free=["reason"])
def refused_backups(data):
    return [(name,) for name in restore(data)[1]]


@model_of(backup)
def database_import(data):
    rows_by_path, _ = restore(data)
    return {
        row[:2]: row for path in sorted(rows_by_path) for row in rows_by_path[path]
    }.values()


def import_time(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", text):
        return datetime.fromisoformat(text)
    return EPOCH + timedelta(microseconds=number(text, int))


@model_of(backup)
def csv_manifest_import(data):
    converters = {
        "account_id": lambda text: number(text, int),
        "holder": None,
        "score": lambda text: number(text, float),
        "active": lambda text: {"true": True, "false": False}[text.lower()],
        "opened_on": lambda text: datetime.strptime(
            text.removesuffix(" 00:00:00"), "%Y-%m-%d"
        ).date(),
        "updated_at": import_time,
        "avatar": lambda text: base64.b64decode(text, validate=True),
    }

    def parse_cell(converter, cell):
        return (
            cell
            if converter is None
            else converter(cell.strip(" ")) if cell.strip(" ") else None
        )

    accounts = {row.account_id: dict(row) for row in data.accounts}
    for record in filter(None, (cells(row.line) for row in data.lines("import/"))):
        record = record[:-1] if record[-1] == "" else record
        with suppress(ValueError, KeyError, OverflowError):
            update = {
                name: parse_cell(converters[name], cell)
                for name, cell in zip(converters, record, strict=False)
            }
            if len(record) <= len(converters) and update["account_id"] is not None:
                accounts.setdefault(update["account_id"], {}).update(update)
    for account in accounts.values():
        *values, avatar = map(account.get, converters)
        yield *values, to_hex(avatar)
