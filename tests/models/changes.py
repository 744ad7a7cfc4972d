"""Reference models for the change data capture (CDC) and dead-letter queue plans."""

import re
import string
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

from millrace.plans import account_changes, recovery
from tests.models.messages import read_notified_files
from tests.models.support import (
    EPOCH,
    Misfit,
    Row,
    dump_json,
    nulls_first_key,
    model_of,
    number,
    only,
    parse_object,
    part,
    to_epoch_units,
    winners,
)

UPSERT_TYPES = ("", "INSERT", "UPDATE", "UPDATE-INSERT")


def flatten_changes(data):
    null_payload = dict.fromkeys(
        ["holder", "balance", "opened_on", "seen_at", "call_micros", "signed_at"]
    )
    return [
        Row(
            row | (row.payload or null_payload),
            second=to_epoch_units(row.source_time, seconds=1),
            deleted=row.is_deleted is True,
        )
        for row in data.account_changes
    ]


def sequence(change):
    return nulls_first_key(*change.pick("second log_file log_position"))


def get_latest_changes(changes):
    return winners(
        changes,
        lambda row: row.account_id,
        lambda row: (sequence(row), not row.deleted, row.change_uuid),
    )


def get_retained_changes(data):
    for change in flatten_changes(data):
        read_date = change.read_time.date() if change.read_time else date(2024, 3, 1)
        if read_date >= date(2024, 2, 28 if change.deleted else 29):
            yield Row(change, day=read_date)


def merge_changes(data, changes):
    replica = {
        row.account_id: Row(
            row, second=to_epoch_units(row.updated_at, seconds=1), origin="kept"
        )
        for row in data.accounts
    }
    for key, change in get_latest_changes(changes).items():
        if key not in replica or replica[key].second <= change.second:
            replica[key] = Row(
                change, origin="replaced" if key in replica else "inserted"
            )
    return [row for row in replica.values() if not row.get("deleted")]


@model_of(account_changes)
def latest_change_per_key(data):
    return [
        row.pick("account_id change_uuid second deleted holder balance")
        for row in get_latest_changes(flatten_changes(data)).values()
    ]


@model_of(account_changes)
def changelog_retention(data):
    return [
        row.pick("change_uuid account_id day deleted")
        for row in get_retained_changes(data)
    ]


@model_of(account_changes)
def merge_into_replica(data):
    return [
        row.pick("account_id holder balance second origin")
        for row in merge_changes(data, get_retained_changes(data))
    ]


@model_of(account_changes)
def follow_snapshot_with_changes(data):
    return [
        row.pick("account_id holder balance opened_on second")
        for row in merge_changes(data, flatten_changes(data))
    ]


@model_of(account_changes)
def drop_stale_changes(data):
    high_watermarks = {}
    for change in sorted(
        flatten_changes(data),
        key=lambda row: (not row.read_time, row.read_time, row.change_uuid),
    ):
        if sequence(change) > high_watermarks.get(change.account_id, ()):
            high_watermarks[change.account_id] = sequence(change)
            yield change.pick("change_uuid account_id second log_file log_position")


@model_of(account_changes)
def replica_drift_audit(data):
    replica = {row.account_id: row for row in data.accounts}
    cdc_state = {
        key: row
        for key, row in get_latest_changes(flatten_changes(data)).items()
        if not row.deleted
    }
    for key in replica.keys() | cdc_state.keys():
        if key not in cdc_state or key not in replica:
            yield key, "only_in_table" if key in replica else "only_in_changes", []
        elif mismatched_columns := [
            column
            for column in ("balance", "holder", "opened_on")
            if replica[key][column] != cdc_state[key][column]
        ]:
            yield key, "differs", mismatched_columns


@model_of(account_changes, free=["batch_id"])
def changes_to_search_actions(data):
    for key, row in get_latest_changes(flatten_changes(data)).items():
        action = (
            ("delete", None, None, None)
            if row.deleted
            else ("update", True, row.holder, row.balance)
        )
        yield str(key), "accounts", *action


def format_iso_timestamp(timestamp):
    date_time, fraction, offset = re.fullmatch(
        r"(.*)(\.\d{3})(.*)", timestamp.isoformat(timespec="milliseconds")
    ).groups()
    return (
        date_time
        + fraction.rstrip("0").rstrip(".")
        + ("Z" if offset == "+00:00" else offset)
    )


def format_iso_duration(micros):
    minutes, millis = divmod(micros // 1000, 60_000)
    components = zip((*divmod(minutes, 60), millis / 1000), "HMS", strict=True)
    return "PT" + (
        "".join(f"{amount:g}{unit}" for amount, unit in components if amount) or "0S"
    )


@model_of(account_changes)
def normalize_change_avro(data):
    for row in flatten_changes(data):
        signed_at = None
        if row.signed_at and None not in row.signed_at.values():
            tz = timezone(timedelta(milliseconds=row.signed_at["offset_millis"]))
            signed_at = format_iso_timestamp(
                (EPOCH + timedelta(microseconds=row.signed_at["micros"])).astimezone(tz)
            )
        yield (
            *row.pick("change_uuid account_id second"),
            to_epoch_units(row.read_time, seconds=1),
            row.read_method.split("-")[0],
            row.deleted,
            None if row.balance is None else f"{row.balance:f}",
            row.opened_on and row.opened_on.isoformat(),
            row.seen_at and format_iso_timestamp(row.seen_at),
            signed_at,
            None if row.call_micros is None else format_iso_duration(row.call_micros),
        )


def queued(data):
    for row in data.lines("dlq/retry/"):
        if "/tmp/.temp" not in row.file_path:
            entry = parse_object(row.line) or {}
            yield row, entry, only(entry.get("message"), dict)


@model_of(recovery, json=["record"])
def dead_letter_replay(data):
    for row, entry, message in queued(data):
        if message is None:
            yield row.file_path, row.line_no, "severe", None, None, None, row.line
            continue
        retry_count = (only(message.get("_metadata_retry_count"), int) or 0) + 1
        error = entry.get("error_message")
        record = dump_json(
            message | {"_metadata_error": error, "_metadata_retry_count": retry_count}
        )
        route = "retry" if retry_count <= 5 else "severe"
        yield (
            row.file_path,
            row.line_no,
            route,
            retry_count,
            only(error, str),
            only(message.get("account_id"), int),
            record,
        )


@model_of(account_changes)
def merge_live_and_replayed(data):
    changes = [Row(row, origin="live") for row in flatten_changes(data)]
    for message in filter(None, (message for _, _, message in queued(data))):
        change = Row(
            account_id=only(message.get("account_id"), int),
            second=only(message.get("_metadata_timestamp"), int),
            holder=only(message.get("holder"), str),
            log_file=only(message.get("_metadata_log_file"), str),
            log_position=only(message.get("_metadata_log_position"), int),
            deleted=message.get("_metadata_deleted") is True,
            origin="replayed",
        )
        if (
            None not in change.pick("account_id second")
            and (only(message.get("_metadata_retry_count"), int) or 0) < 5
        ):
            changes.append(change)

    def sort_key(row):
        return (
            sequence(row),
            not row.deleted,
            row.origin == "live",
            nulls_first_key(row.holder),
        )

    latest = winners(changes, lambda row: row.account_id, sort_key).values()
    return [
        row.pick("account_id holder second origin") for row in latest if not row.deleted
    ]


@model_of(recovery)
def retry_until_parents_exist(data):
    loaded_at_retry = {
        row.account_id: 0
        for row in data.accounts
        if row.parent_id in (None, row.account_id)
    }
    for retry in range(1, 6):
        loaded_at_retry = {
            row.account_id: retry
            for row in data.accounts
            if row.parent_id in loaded_at_retry
        } | loaded_at_retry
    for key, parent_id in (row.pick("account_id parent_id") for row in data.accounts):
        yield key, parent_id, (
            "loaded" if key in loaded_at_retry else "severe"
        ), loaded_at_retry.get(key, 6)


def parse_utc_timestamp(text, tz_pattern=r"(Z|[+-]\d\d:\d\d)?"):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?" + tz_pattern, only(text, str) or ""
    ):
        raise Misfit(text)
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)


def seconds(value):
    try:
        return (
            value // 1000
            if only(value, int) is not None
            else to_epoch_units(parse_utc_timestamp(value, "Z?"), seconds=1)
        )
    except ValueError:
        return 0


def coerce_source_fields(source):
    """Set strictly typed fields to null on a type mismatch and cast all other fields to strings."""
    field_types = {
        "table": str,
        "is_deleted": bool,
        "log_position": int,
        "scn": int,
        "primary_keys": list,
    }
    coerced = {
        name: only(value, field_types[name]) if name in field_types else as_text(value)
        for name, value in source.items()
    }
    primary_keys = coerced.get("primary_keys")
    return coerced | {"primary_keys": primary_keys and list(map(as_text, primary_keys))}


def envelopes(data, require_payload=True, lines="change_lines"):
    for row in sorted(
        getattr(data, lines), key=lambda row: row.pick("file_time file_path line_no")
    ):
        event = parse_object(row.line) or {}
        payload = only(event.get("payload"), dict)
        if event and (payload is not None or not require_payload):
            event |= {
                name: as_text(event.get(name)) for name in ("uuid", "read_method")
            }
            source = coerce_source_fields(part(event, "source_metadata"))
            yield Row(
                row,
                event=event,
                source=source,
                payload=payload,
                lowered={
                    name.lower(): value for name, value in (payload or {}).items()
                },
                table=only(source.get("table"), str),
                second=seconds(event.get("source_timestamp")),
                deleted=source.get("is_deleted") is True,
                is_mysql=(event["read_method"] or "").startswith("mysql"),
                kind=(source.get("change_type") or "").upper(),
            )


def as_text(value):
    return (
        value if value is None or type(value) is str else dump_json(value, sort=False)
    )


def note(payload):
    return next(
        (payload[name] for name in ("note", "NOTE") if type(payload.get(name)) is str),
        None,
    )


def flag_plain_mysql(change):
    return Row(
        change, is_mysql=(change.event["read_method"] or "").split("-")[0] == "mysql"
    )


def get_log_positions(change):
    position_fields = (
        ("log_file", "log_position") if change.is_mysql else ("row_id", "scn")
    )
    return [
        change.source.get(name) if name in position_fields else None
        for name in ("log_file", "log_position", "row_id", "scn")
    ]


def build_replicas(changes):
    def get_record_key(change):
        key_columns = change.source.get("primary_keys")
        key_values = (
            [as_text((change.payload or {}).get(name)) for name in key_columns]
            if key_columns
            else [change.source.get("row_id")]
        )
        return change.table, None if None in key_values else "|".join(key_values)

    def sort_key(change):
        log_file, log_position, _, scn = get_log_positions(change)
        return nulls_first_key(
            change.second,
            log_file,
            log_position,
            scn,
            not change.deleted,
            change.file_path,
            change.line_no,
        )

    valid_changes = [
        change for change in changes if change.payload is not None or change.deleted
    ]
    for record_key, change in winners(valid_changes, get_record_key, sort_key).items():
        if None not in record_key and not change.deleted:
            string_values = {
                name: as_text(value) for name, value in change.payload.items()
            }
            yield *record_key, change.second, change.event.get("uuid"), note(
                string_values
            )


def whole(value):
    return number(str(int(number(as_text(value), Decimal))), int)


def nine_places(value):
    return number(as_text(value), Decimal).quantize(
        Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38)
    )


def truth(value):
    if isinstance(value, dict | list):
        raise Misfit(value)
    return (
        value.lower() in ("true", "t", "yes", "y", "on")
        if type(value) is str
        else bool(value)
    )


def in_millis(value):
    return EPOCH + timedelta(
        milliseconds=to_epoch_units(parse_utc_timestamp(value), milliseconds=1)
    )


def day(value):
    return (
        date.fromisoformat(value)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", as_text(value))
        else parse_utc_timestamp(value).date()
    )


def convert_values(change, converters, keys):
    """Return the change's converted column values, or None on a non-retryable error."""
    raw_values = (
        {key: change.lowered.get(key) for key in keys}
        if change.kind == "DELETE"
        else change.lowered
    )
    try:
        values = {
            name: None if value is None else converters[name](value)
            for name, value in raw_values.items()
        }
    except (KeyError, ValueError, ArithmeticError):
        return None
    is_valid = change.kind in (*UPSERT_TYPES, "DELETE") and all(
        values.get(key) is not None for key in keys
    )
    return values if is_valid and values.keys() <= converters.keys() else None


MEMBER_CONVERTERS = dict(
    member_id=whole,
    points=whole,
    balance=nine_places,
    active=truth,
    seen_at=in_millis,
    born_on=day,
    note=as_text,
)


def replay_pallet_and_box_changes(data):
    """Apply changes sequentially and return the final rows and the total number of retries."""
    primary_keys = {"pallets": ["pallet_id"], "boxes": ["pallet_id", "box_no"]}
    column_converters = {
        "pallets": {"note": as_text},
        "boxes": {"qty": whole, "note": as_text},
    }
    batches = {
        to_epoch_units(row.file_time, minutes=1): [] for row in data.linked_change_lines
    }
    for arrival_order, change in enumerate(
        envelopes(data, lines="linked_change_lines")
    ):
        if change.table in primary_keys:
            converters = column_converters[change.table] | dict.fromkeys(
                primary_keys[change.table], whole
            )
            if values := convert_values(change, converters, primary_keys[change.table]):
                typed_change = Row(change, order=arrival_order, typed=values, retries=0)
                batches[to_epoch_units(change.file_time, minutes=1)].append(
                    typed_change
                )

    minutes = sorted(batches)
    retry_queue = []
    total_retries = 0
    rows = {}
    high_watermarks = {}
    while minutes or retry_queue:
        batch = retry_queue + (batches[minutes.pop(0)] if minutes else [])
        retry_queue = []
        for change in sorted(
            batch, key=lambda change: (change.table == "boxes", change.order)
        ):
            key = change.table, change.typed["pallet_id"], change.typed.get("box_no")
            scn = change.source.get("scn")
            position = (change.second, -1 if scn is None else scn)
            is_delete = change.kind == "DELETE"
            if position <= high_watermarks.get(key, ()):
                continue
            if change.table == "pallets":
                violates_foreign_key = is_delete and any(
                    row_key[:2] == ("boxes", key[1]) for row_key in rows
                )
            else:
                violates_foreign_key = (
                    not is_delete and ("pallets", key[1], None) not in rows
                )
            if violates_foreign_key:
                retry_queue += [Row(change, retries=change.retries + 1)] * (
                    change.retries < 5
                )
                continue
            high_watermarks[key], rows[key] = position, rows.get(key, {}) | change.typed
            if is_delete:
                del rows[key]
        total_retries += len(retry_queue)
    return [
        (*key, row.get("qty"), row.get("note")) for key, row in rows.items()
    ], total_retries


def nested_changes(data):
    for record in data.log_records:
        change = parse_object(record.record_value) or {}
        if record.topic.startswith("db1.shop.") and change.get("op") in (
            "c",
            "u",
            "d",
            "r",
        ):
            after = only(change.get("after"), dict)
            after_summary = (
                (None, None, None)
                if after is None
                else (sorted(after), only(after.get("note"), str), dump_json(after))
            )
            field_names, note_text, after_json = after_summary
            yield Row(
                record,
                op=change["op"],
                millis=only(change.get("ts_ms"), int),
                names=field_names,
                note=note_text,
                full=after_json,
            )
