"""Reference models for the plans that copy, export and reshape typed tables."""

import base64
import struct
from collections import defaultdict
from datetime import UTC, datetime

from millrace.plans import backup, exports, privacy, search, wide_columns
from tests.models.support import dump_json, to_hex, model_of, to_epoch_units


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total(entries):
    amounts = [row.amount for row in entries if row.amount is not None]
    return sum(amounts) if amounts else None


def format_iso_date(value):
    return value and value.isoformat()


def plain_text(value):
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    return dump_json(value) if isinstance(value, bool | list) else str(value)


@model_of(exports)
def partitioned_table_copy(data):
    for row in data.ledger_entries:
        if row.currency in ("EUR", "JPY"):
            yield (
                *row.pick("entry_id account_id booked_at amount currency memo"),
                row.booked_at and row.booked_at.date(),
            )


@model_of(exports)
def table_load_with_dispositions(data):
    existing = [row for row in data.device_states if row.is_online]
    incoming = [row for row in data.device_states if not row.is_online]
    for disposition, rows in {
        "append": existing + incoming,
        "truncate": incoming,
        "if_empty": existing or incoming,
    }.items():
        yield from [
            (disposition, *row.pick("site device_id firmware uptime")) for row in rows
        ]


@model_of(exports)
def table_to_parquet(data):
    return [
        (
            *row.pick("account_id holder balance updated_at"),
            to_hex(row.avatar),
            row.tags,
        )
        for row in data.accounts
    ]


@model_of(exports)
def table_to_csv(data):
    for row in data.accounts:
        values = row.pick("account_id holder active opened_on avatar tags notes")
        csv_fields = [
            "" if value is None else '"' + plain_text(value).replace('"', '""') + '"'
            for value in values
        ]
        yield row.account_id, ",".join(csv_fields)


@model_of(exports, free=["split"])
def table_to_tfrecords(data):
    for row in data.accounts:
        score = row.score and struct.unpack("f", struct.pack("f", row.score))[0]
        tags = row.tags and [tag for tag in row.tags if tag is not None]
        yield (
            row.account_id,
            row.active,
            to_epoch_units(row.updated_at, microseconds=1),
            score,
            row.holder,
            format_iso_date(row.opened_on),
            tags,
        )


@model_of(exports)
def archive_partitions(data):
    partitions = group_by(
        data.ledger_entries,
        lambda row: f"{row.booked_at:%Y%m%d}" if row.booked_at else "__NULL__",
    )
    for partition_id, entries in partitions.items():
        last_modified = max(row.modified_at for row in entries)
        if last_modified <= datetime(2024, 2, 20, tzinfo=UTC):
            yield (
                partition_id,
                last_modified,
                True,
                len(entries),
                total(entries),
                len(entries) if partition_id == "__NULL__" else 0,
            )
        else:
            yield partition_id, last_modified, False, 0, None, len(entries)


@model_of(backup, free=["file_name"])
def database_export(data):
    for row in data.accounts:
        yield "accounts", *row.pick(
            "account_id parent_id holder balance updated_at"
        ), True
    for row in data.ledger_entries:
        yield "ledger_entries", *row.pick(
            "entry_id account_id memo amount modified_at"
        ), True


@model_of(backup)
def backup_restore_round_trip(data):
    columns_by_table = {
        "region": "r_regionkey r_name",
        "nation": "n_nationkey n_name",
        "customer": "c_custkey c_name",
        "orders": "o_orderkey o_orderpriority",
    }
    return [
        (table, *row.pick(columns), True)
        for table, columns in columns_by_table.items()
        for row in getattr(data, table)
    ]


@model_of(search, free=["doc", "batch_id"])
def table_to_search_index(data):
    holders_by_account = {row.account_id: row.holder for row in data.accounts}
    for row in data.ledger_entries:
        currency = (
            "none" if row.currency is None else row.currency.encode().lower().decode()
        )
        yield (
            str(row.entry_id),
            f"ledger-{currency}",
            holders_by_account.get(row.account_id),
            row.amount,
            row.memo,
        )


@model_of(wide_columns)
def table_to_cells(data):
    entries_by_account = group_by(data.ledger_entries, lambda row: row.account_id)
    for row in data.accounts:
        account_entries = entries_by_account[row.account_id]
        for qualifier, value in {
            "holder": row.holder,
            "active": row.active,
            "entry_count": len(account_entries),
            "total": total(account_entries),
        }.items():
            yield str(row.account_id), "profile", qualifier, (
                "" if value is None else plain_text(value)
            )


def cell_bytes(value, int_format=">q"):
    match value:
        case None:
            return b""
        case bool():
            return b"\xff" if value else b"\0"
        case int() | float():
            return struct.pack(">d" if isinstance(value, float) else int_format, value)
        case datetime():
            return (
                value.isoformat(timespec="milliseconds").replace("+00:00", "Z").encode()
            )
    return value.encode()


@model_of(wide_columns)
def collection_table_to_cells(data):
    for row in data.device_states:
        values = {
            name: cell_bytes(row[name])
            for name in ("firmware", "uptime", "load_avg", "is_online", "seen_at")
        }
        for index, alarm in enumerate(row.alarms or []):
            values[f"alarms[{index}]"] = cell_bytes(alarm)
        for index, (name, count) in enumerate(sorted((row.counters or {}).items())):
            values[f"counters[{index}].key"] = cell_bytes(name)
            values[f"counters[{index}].value"] = cell_bytes(count, ">i")
        row_key = "#".join(map(plain_text, row.pick("site device_id serial_no")))
        yield from [
            (row_key, "default", qualifier, to_hex(value))
            for qualifier, value in values.items()
        ]


@model_of(wide_columns)
def cells_to_wide_row_files(data):
    for row_key, cells in group_by(data.wide_cells, lambda cell: cell.row_key).items():
        cells.sort(key=lambda cell: (cell.family, cell.qualifier, -cell.ts_micros))
        for position, cell in enumerate(cells):
            output_values = (
                to_hex(row_key),
                position,
                len(cells),
                cell.family,
                to_hex(cell.qualifier),
                cell.ts_micros,
                to_hex(cell.cell_value),
            )
            yield from [("avro", *output_values), ("parquet", *output_values)]


@model_of(wide_columns)
def wide_row_files_to_cells(data):
    existing = {
        cell.pick("row_key family qualifier ts_micros"): (cell.cell_value, "kept")
        for cell in data.wide_cells
    }
    restored = {}
    for row in data.wide_rows:
        for cell in row.cells:
            if cell and None not in cell.values():
                cell_key = (
                    row.row_key,
                    cell["family"],
                    cell["qualifier"],
                    cell["ts_micros"],
                )
                restored[cell_key] = cell["cell_value"], (
                    "replaced" if cell_key in existing else "added"
                )
    for (row_key, family, qualifier, ts_micros), (value, origin) in (
        existing | restored
    ).items():
        yield to_hex(row_key), family, to_hex(qualifier), ts_micros, to_hex(
            value
        ), origin


@model_of(privacy, free=["email", "notes"])
def deidentify_table(data):
    for row in data.accounts:
        yield row.account_id, row.holder and row.holder[0].ljust(
            len(row.holder), "*"
        ), row.balance
