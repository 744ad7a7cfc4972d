"""Edge-case rows for the input tables.

All data is synthetic, including the names, card numbers and corrupt content.
"""

import bz2
import gzip
import math
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.plans.files import DEPOT
from tests.builders import (
    START,
    as_bytes,
    as_text,
    avro_bytes,
    avro_file,
    avro_long,
    backup_files,
    change,
    log_record,
    message,
    minutes_after_start,
)

SPECIAL_CHARS_TEXT = ' "a", \\ {b} [c] é\t\U0001f600 '
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)

NON_OBJECT_TEXTS = [
    "",
    " ",
    "null",
    "[1]",
    '"text"',
    "1.50",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
]
MALFORMED_OBJECTS = [
    '{"order_id":1,"ticket_id":1} trailing',
    '{"order_id":1,"ticket_id":1}}',
    '{"order_id":1,"ticket_id":1},{"order_id":2}',
    '{"order_id":1,"ticket_id":1}]',
]
# JSON members that a parser would reformat, plus one nested too deeply for a simple regex.
DEEPLY_NESTED_MEMBERS = (
    '"whole":2.0,"deep" : '
    + '[{"a:,":' * 7
    + "1.0"
    + "}]" * 7
    + ' ,"long":0.'
    + "1234567890" * 4
)
EDGE_CASE_OBJECTS = [
    '{"order_id":9,' + DEEPLY_NESTED_MEMBERS + "}",
    " { } ",
    '{"order_id":"first","order_id":2,"ticket_id":0,"ticket_id":3}',
    '{"ORDER_ID":1,"":2,"a.b`c":[1.0,1e2,-0,12345678901234567890.123456789012345678901]}',
    '{"order\\u005fid":4,"deep":'
    + "[" * 40
    + '{"z":"]}"}'
    + "]" * 40
    + ',"last":true}',
    as_text(
        {
            SPECIAL_CHARS_TEXT: SPECIAL_CHARS_TEXT,
            "mixed": [
                None,
                1,
                "1",
                [1],
                [],
                {},
                {"b": 1, "a": 2.5},
                {"a": 0.5, "b": 2},
            ],
        }
    ),
]
JSON_EDGE_CASES = NON_OBJECT_TEXTS + MALFORMED_OBJECTS + EDGE_CASE_OBJECTS

PURCHASES = [
    {
        "order_id": 2**63 - 1,
        "account_id": -(2**63),
        "amount": 10**25,
        "currency": "éuß",
    },
    {"order_id": 2**63, "account_id": None, "amount": 1, "currency": "x"},
    {"order_id": 1.0, "account_id": 1, "amount": 1, "currency": "x", "basket": []},
    {"order_id": True, "basket": [{"sku": "a", "qty": 1}]},
    {
        "order_id": 5,
        "account_id": None,
        "amount": None,
        "currency": SPECIAL_CHARS_TEXT,
        "test": "true",
    },
    {"order_id": 6, "test": 1, "basket": [{"sku": "a", "qty": 1}, None]},
    {"order_id": 7, "basket": {}},
    b'{"order_id":8,"currency":"\xff\xf0\x9f"}',
]
LOGS = [
    {"_metadata": {}, "timestamp": "2024-01-01T00:00:00Z"},
    {"_metadata": "text", "timestamp": "1969-12-31t23:59:59.9995z"},
    {
        "_metadata": {
            "time": "2024-02-30T00:00:00Z",
            "host": "null",
            "index": 1,
            "fields": {},
            "event": "",
        },
        "n": 2.0,
    },
    {
        "data": {"timestamp": None},
        "attributes": None,
        "timestamp": "2024-01-01T00:00:00Z",
    },
    {
        "timestamp": 5,
        "protoPayload": {"timestamp": ""},
        "message": "replaced",
        "severity": 3,
    },
    '{\n  "timestamp": "2024-01-01T00:00:00.123456789+05:30",\r\n  "protoPayload": [1]\n}',
    b"one\r\ntwo\n\n\xed\xa0\x80",
]
ROW_CHANGES = [
    {
        "_metadata_dataset": "a/b",
        "_metadata_table": "..$ x*",
        "note": "lower",
        "Note": "upper",
        "": 1,
    },
    {
        "_metadata_dataset": "crm",
        "_metadata_table": "contacts",
        "origin": {"z": 1.0, "a": [SPECIAL_CHARS_TEXT]},
        "due_on": None,
    },
    {"_metadata_dataset": "crm", "_metadata_table": "contacts", "due_on": "2023-02-29"},
    {"_metadata_dataset": "crm", "_metadata_table": "contacts", "due_on": 20240229},
    {
        "_metadata_dataset": "crm",
        "_metadata_table": "contacts",
        "_metadata_message_id": "own",
        "a.b": "dot",
    },
    {"_metadata_dataset": 1, "_metadata_table": "contacts"},
    {"_metadata_dataset": "crm", "_metadata_table": "表" * 90, "note": "long name"},
    '{"_metadata_dataset":"crm","_metadata_table":"contacts","origin":{"z":1,"a":2.0},'
    + DEEPLY_NESTED_MEMBERS
    + "}",
]
ENTITY_LINES = [
    {
        "key": {"namespace": None, "kind": "odd", "name": SPECIAL_CHARS_TEXT},
        "properties": {"n": 2.0},
    },
    {"key": {"namespace": 1, "kind": "odd", "name": "a"}, "properties": {}},
    {"key": {"kind": "", "name": "a"}, "properties": {}},
    {"key": {"kind": "odd", "name": "a"}, "properties": []},
    {"key": {"kind": "odd", "name": "twice"}, "properties": {}},
    {
        "key": {"namespace": "", "kind": "odd", "name": "twice"},
        "properties": {"a": None},
    },
]
READINGS = [
    b"",
    avro_long(-1)
    + avro_long(-1)
    + avro_long(0)
    + avro_bytes(b"\xff")
    + avro_long(-1)
    + avro_bytes(avro_bytes("a"))
    + b"\0rest",
    avro_long(1) + avro_long(2**62) + avro_long(0) + avro_bytes("") + avro_long(0),
    avro_long(1) + avro_long(1) + avro_long(0) + avro_long(2**40),
    avro_long(1) + avro_long(1) + avro_long(-1) + avro_bytes("") + avro_long(0),
    avro_long(1) + avro_long(1) + avro_long(0) + avro_bytes("") + avro_long(2**40),
]
SHIPMENTS = [
    b"",
    b"\x18\x09\x30\x05\x32\x02\x06\x07",
    b"\x12\x01\xff",
    b"\x2a\x00\x3a\x06\x0a\x04dock",
    b"\x00",
]
EDGE_CASE_ATTRIBUTES = [
    {},
    {"region": None},
    {"region": ""},
    {"region": "eu-west\n"},
    {"a": "z", "a-b": SPECIAL_CHARS_TEXT, "order_id": "1"},
]
NOTIFICATION_PATHS = [
    "changes/odd one+%41/1.jsonl",
    "changes/odd one+%41//1.jsonl",
    "changes/.odd/_1.jsonl",
    "../x",
    "/absolute",
    "changes",
    "long" * 99,
    "a\0b",
    "",
    None,
]

MEMBER = ["member_id"]
STOCK = {"keys": ["SITE_ID", "SKU"], "method": "oracle-cdc"}
EARLY_CHANGES = [
    change(
        "members",
        {"member_id": 1, "note": "ten"},
        keys=MEMBER,
        log_file="a",
        log_position=10,
    ),
    change(
        "members",
        {"member_id": "1", "note": "nine"},
        keys=MEMBER,
        log_file="a",
        log_position=9,
    ),
    change("members", {"member_id": 2, "tier": 1}, 5, MEMBER, "DELETE"),
    change(
        "members",
        {"member_id": "3.9", "points": "9007199254740993.99999999999999999999"},
        keys=MEMBER,
    ),
    change(
        "members",
        {"member_id": 4, "points": 1e3, "balance": "-0.0000000005", "active": 0.0},
        -1,
        MEMBER,
        "",
    ),
    change(
        "members",
        {"member_id": 5, "active": [], "note": "a\0b"},
        "2024-01-01T00:00:00+01:00",
        MEMBER,
    ),
    change(
        "members",
        {
            "member_id": 6,
            "born_on": "2024-02-29T23:30:00-01:00",
            "seen_at": "1969-12-31 23:59:59.9999",
        },
        keys=MEMBER,
    ),
    change("members", None, 9, MEMBER, "DELETE"),
    change("MEMBERS", {"MEMBER_ID": 7, "NOTE": SPECIAL_CHARS_TEXT}, keys=["MEMBER_ID"]),
    change("STOCK", {"SITE_ID": 1, "SKU": "a", "QTY": 1, "NOTE": "first"}, 1, **STOCK),
    change("STOCK", {"SITE_ID": 1, "SKU": "a", "QTY": None}, 3, **STOCK),
    change("STOCK", {"SITE_ID": 1, "SKU": "b", "QTY": "x"}, 3, kind="DELETE", **STOCK),
    change(
        "AUDIT$LOG",
        {"NOTE": "gone"},
        1,
        [],
        method="oracle-cdc",
        row_id="AAAAAAAAZZZZZZZZZZ",
    ),
    change(
        "AUDIT$LOG", None, 2, [], "DELETE", "oracle-cdc", row_id="AAAAAAAAZZZZZZZZZZ"
    ),
    change("AUDIT_LOG", {}, 1, [], method="oracle-cdc", row_id="AAAAAAAAZZZZZZZZZé"),
    change(None, {"id": 1}),
    change(
        "members",
        {"member_id": 8, "note": 1.5},
        keys="member_id",
        kind=5,
        log_position="1",
        log_file=["a"],
    ),
]
LATE_CHANGES = [
    change("members", {"member_id": 2, "note": "too late"}, 4, MEMBER, "INSERT"),
    change("members", {"member_id": 1}, 2, MEMBER),
    change("STOCK", {"SITE_ID": "1.5", "SKU": "a", "NOTE": "stale"}, 2, **STOCK),
    change("STOCK", {"SITE_ID": 1, "SKU": "b", "NOTE": "revived"}, 4, **STOCK),
]
HIDDEN_FILE_CHANGES = [
    change(
        "members",
        {"member_id": 9, "note": "20"},
        1,
        MEMBER,
        method="mysql8-cdc",
        log_position=20,
    ),
    change(
        "members",
        {"member_id": 9, "note": "10"},
        1,
        MEMBER,
        method="mysql8-cdc",
        log_position=10,
    ),
    change("deep", {"id": 1, "more": 0}).replace('"more": 0', DEEPLY_NESTED_MEMBERS),
]


def foreign_key_change(table, pallet_id, second, kind="INSERT", **values):
    return change(
        table,
        {"pallet_id": pallet_id, **values},
        second,
        kind=kind,
        method="oracle-cdc",
    )


# Keyed by arrival minute. Pallet 1 arrives just in time to satisfy its box's foreign key;
# pallet 2 arrives too late.
FOREIGN_KEY_CHANGES = {
    -1: [
        *JSON_EDGE_CASES,
        foreign_key_change(
            "boxes", 1, 1, box_no=1, qty="2.9", note=SPECIAL_CHARS_TEXT + "\0"
        ),
        foreign_key_change("boxes", 2, 1, box_no=1),
        foreign_key_change("boxes", 3, 1, box_no=1, qty=1),
        foreign_key_change("pallets", 3, 1, note="emptied later"),
    ],
    0: [
        foreign_key_change("pallets", 3, 5, "DELETE"),
        foreign_key_change("boxes", 1, 2, "UPDATE", box_no=1, qty=None),
    ],
    2: [
        foreign_key_change("boxes", 3, 4, "DELETE", box_no=1),
        foreign_key_change("pallets", 3, 3, "UPDATE", note="older"),
    ],
    4: [foreign_key_change("pallets", 1, 1)],
    5: [foreign_key_change("pallets", 2, 1)],
}
NESTED_CHANGES = [
    ({"id": 4}, '{"op":"c","ts_ms":1,"after":{"id":4,' + DEEPLY_NESTED_MEMBERS + "}}"),
    (
        {"id": 1},
        {"op": "c", "ts_ms": "late", "after": {"id": 1, "note": 5, "Note": 1.0}},
    ),
    ({"id": 2}, {"op": "u", "ts_ms": 1, "after": None}),
    (None, {"op": "r", "ts_ms": 1, "after": {}}),
    ("plain key", {"op": "c", "ts_ms": 1, "after": {SPECIAL_CHARS_TEXT: 1}}),
    ({"id": 3}, {"op": "C", "after": {}}),
]
FILMS = [
    {"year": year, "cast": cast}
    for year, cast in [
        ("-123x", [None, "b"]),
        (" 199", "a"),
        (2**31, [1]),
        (1999.0, []),
        ("١٩٩٩", None),
    ]
]

HEADER = "sku,label,price,qty,in_stock"
TEXT_FILES = {
    "access/odd one.log": [
        "2024-02-30T00:00:00Z GET / 200 1",
        "2024-02-29T00:00:00Z   007 -",
        "2024-02-29T00:00:00Z GET / 200 1 ",
        " ",
    ],
    "json/odd.json": [
        *JSON_EDGE_CASES,
        {"ticket_id": 1, "owner": {}, "labels": [None, ""]},
        {"ticket_id": 1, "owner": {"name": 1}},
        {"ticket_id": 1, "labels": [["a"]]},
    ],
    "csv/day=2024-02-28/only header.csv": [HEADER],
    "csv/odd[1]/a+b%20.csv": [
        HEADER,
        HEADER,
        " ",
        ',"a ""b"", c",1e2,+1,TRUE',
        'a,b"c,,,',
        "a,b, 1,1,x",
        "a,b,1,2147483648,x",
        '"","","",""',
    ],
    "csv/odd/blank first.csv": ["", "a,b,1,1,true"],
    "cards/odd/cards_eu.csv": [
        "Other,Names,Entirely,Here",
        '"\U0001f600é, x",0000-1111,1/2, 5',
        ",none,,",
        "a,b,c",
        "",
    ],
    "cards/odd/headless.csv": [
        "Ann Example,00001111,1/2,5",
        "Bo Example,00001111,1/2,6",
    ],
    "cards/odd/bad-name.csv": ["a,b,c,d", "a,b,c,d"],
    "import/zz.csv": [
        "1,a,1,true,2024-2-9,-1,AA==,",
        "1,,",
        "1",
        " 2 , b ,,, , ,",
        "3,a,1,true,2024-2-30",
        "4,a,,,,,,,",
        ",",
        '5,"a',
    ],
    "entities/odd.json": [*JSON_EDGE_CASES, *ENTITY_LINES],
    "access/_x.log": ["2024-02-29T00:00:00Z GET /hidden 200 1"],
    "access/.x": ["2024-02-29T00:00:01Z GET /hidden 200 1"],
    "json/_x.json": [{"ticket_id": 11}],
    "json/.x/y.json": [{"ticket_id": 12}],
    "csv/day=2024-02-28/_x.csv": [HEADER, "under,b,1,1,true"],
    "csv/_odd/.x.csv": [HEADER, "dot,b,1,1,true"],
    "cards/.odd/_x.csv": ["Name,Number,Month,Limit", "Cy Example,00001111,1/2,7"],
    "import/_x.csv": ["6,under"],
    "import/.x.csv": ["7,dot"],
    "entities/_x.json": [{"key": {"kind": "odd", "name": "under"}, "properties": {}}],
    "entities/.x.json": [{"key": {"kind": "odd", "name": "dot"}, "properties": {}}],
    "dlq/retry/odd/_x.json": [
        '{"message":{' + DEEPLY_NESTED_MEMBERS + ',"_metadata_retry_count":1}}'
    ],
    "dlq/retry/.x": [{"message": {"account_id": 4, "_metadata_timestamp": 9}}],
    "dlq/retry/odd/1.json": [
        *JSON_EDGE_CASES,
        {"message": {}},
        {
            "message": {
                "account_id": 1,
                "_metadata_timestamp": 9,
                "_metadata_retry_count": "9",
                "n": 1.0,
            },
            "error_message": [1],
        },
        {
            "message": {
                "account_id": 2,
                "_metadata_timestamp": 9,
                "_metadata_retry_count": 4,
                "holder": SPECIAL_CHARS_TEXT,
            }
        },
        {
            "message": {
                "account_id": 3,
                "_metadata_timestamp": 9,
                "_metadata_retry_count": 5,
            }
        },
    ],
}

TICKET = b'{"ticket_id":1}\r\n{"ticket_id":2,"title":"\xff"}\n{"ticket_id":3}'


def encode_depot(depot_id):
    return avro_long(depot_id) + avro_long(1) + avro_bytes("") + avro_long(0)


STORED_FILES = {
    "plain/sub folder/odd+%20.log": b"a\rb\r\n\n\xff \n",
    "plain/_hidden.bin": b"\0",
    "packed/odd/members.gz": gzip.compress(TICKET[:9]) + gzip.compress(TICKET[9:]),
    "packed/odd/nothing.bz2": bz2.compress(b""),
    "packed/odd/empty.gz": b"",
    "packed/odd/upper.GZ": gzip.compress(TICKET),
    "packed/odd/no checksum.deflate": zlib.compress(TICKET)[:-2],
    "packed/odd/cut later.bz2": bz2.compress(TICKET) + bz2.compress(TICKET)[:-9],
    "packed/odd/garbled later.bz2": bz2.compress(TICKET) + b"BZh9 rubbish",
    "packed/odd/streams.bz2": bz2.compress(TICKET[:9]) + bz2.compress(TICKET[9:]),
    "packed/odd/more.deflate": zlib.compress(TICKET) + zlib.compress(TICKET)[:9],
    "packed/odd/same.bz2": b"rubbish",
    "packed/odd/same.deflate": zlib.compress(TICKET),
    "packed/odd/same.gz": gzip.compress(TICKET[:15]),
    "packed/odd/same.zip": b"PK",
    "packed/.odd/_x.json.gz": gzip.compress(TICKET),
    "backup/odd-manifest/a-manifest.json": b'{"files":[{"name":1,"md5":"x"}]}',
    "backup/odd-manifest/b-manifest.json": b'{"files":[]}',
    "backup/odd-manifest/c-manifest.json": as_bytes(
        {"files": [{"name": "../x", "md5": ""}] * 2}
    ),
    "backup/odd-manifest/export.json": b"{",
    **backup_files(
        "backup/odd-good",
        "depots",
        avro_file(DEPOT, [encode_depot(1)], [encode_depot(1)[:1] + b"\0\0"]),
    ),
    **backup_files("backup/_odd", "depots", avro_file(DEPOT, [encode_depot(5)])),
    **backup_files(
        "backup/odd-cut",
        "depots",
        avro_file(DEPOT, [encode_depot(2)], [encode_depot(3)])[:-18],
    ),
    **backup_files(
        "backup/odd-garbled", "depots", avro_file(DEPOT, [encode_depot(4)], [b"\2\x7e"])
    ),
}

ACCOUNT = {
    "updated_at": BEFORE_1970,
    "balance": Decimal("-0.50"),
    "opened_on": date(1900, 1, 1),
    "active": True,
}
PAYLOAD = {
    "balance": Decimal(0),
    "seen_at": BEFORE_1970,
    "call_micros": 999,
    "signed_at": {"micros": 0, "offset_millis": -12_600_000},
}
CELL = {"family": "f", "qualifier": b"", "ts_micros": -(2**63), "cell_value": b""}


def _line_rows(path, lines, **extra_columns):
    return [
        {"file_path": path, "line_no": line_no, "line": as_text(line), **extra_columns}
        for line_no, line in enumerate(lines, 1)
    ]


def _account_change(uuid, **values):
    return {
        "change_uuid": uuid,
        "account_id": 1,
        "source_time": BEFORE_1970,
        "read_method": "",
        **values,
    }


def build_edge_case_rows():
    payloads_by_topic = {
        "purchases": PURCHASES,
        "logs": LOGS,
        "row_changes": ROW_CHANGES,
        "entity_writes": ENTITY_LINES,
    }
    finalize_attributes = {"eventType": "OBJECT_FINALIZE", "bucketId": "landing"}
    return {
        "messages": [
            *[
                message(payload, topic)
                for topic, topic_payloads in payloads_by_topic.items()
                for payload in JSON_EDGE_CASES + topic_payloads
            ],
            *[
                message("", topic, attributes, BEFORE_1970)
                for topic in payloads_by_topic
                for attributes in EDGE_CASE_ATTRIBUTES
            ],
            *[message(payload, "readings_avro") for payload in READINGS],
            *[message(payload, "shipments_proto") for payload in SHIPMENTS],
            *[
                message("", "file_events", finalize_attributes | {"objectId": path})
                for path in NOTIFICATION_PATHS
            ]
            * 2,
        ],
        "log_records": [
            *[
                log_record(value, "meters_north", created=minutes_after_start(-index))
                for index, value in enumerate(JSON_EDGE_CASES)
            ]
            * 2,
            log_record(
                {"meter_id": 1, "kwh": "1"},
                "meters_south",
                offset=2**40,
                time=minutes_after_start(3),
            ),
            *[
                log_record(value, "db1.shop.odd.more", key)
                for key, value in NESTED_CHANGES
            ],
        ],
        "change_lines": [
            *_line_rows(
                NOTIFICATION_PATHS[0],
                JSON_EDGE_CASES + EARLY_CHANGES,
                file_time=minutes_after_start(-57),
            ),
            *_line_rows(
                "changes/odd late/1.jsonl",
                LATE_CHANGES,
                file_time=minutes_after_start(3),
            ),
            *_line_rows(
                "changes/.odd/_1.jsonl",
                HIDDEN_FILE_CHANGES,
                file_time=minutes_after_start(2),
            ),
        ],
        "linked_change_lines": [
            row
            for minute, lines in FOREIGN_KEY_CHANGES.items()
            for row in _line_rows(
                f"changes/odd/{minute}.jsonl",
                lines,
                file_time=minutes_after_start(minute),
            )
        ],
        "account_changes": [
            _account_change("a", payload=PAYLOAD, log_position=9),
            _account_change(
                "b",
                payload={"signed_at": {"micros": 1}, "call_micros": 36_010_500_000},
                log_position=10,
            ),
            _account_change("c", is_deleted=True, log_position=10),
        ],
        "accounts": [
            {
                **ACCOUNT,
                "account_id": 1,
                "parent_id": 1,
                "holder": SPECIAL_CHARS_TEXT,
                "email": "",
                "score": math.nan,
                "tags": [None, SPECIAL_CHARS_TEXT],
            },
            {
                **ACCOUNT,
                "account_id": -2,
                "parent_id": 1,
                "email": "é" * 750,
                "avatar": bytes(100),
                "notes": '"\r\n' * 501,
                "tags": [],
            },
        ],
        "ledger_entries": [
            {
                "entry_id": 1,
                "account_id": 0,
                "modified_at": BEFORE_1970,
                "booked_at": BEFORE_1970,
                "currency": "A/B ",
            },
            {
                "entry_id": 2,
                "account_id": 1,
                "modified_at": BEFORE_1970,
                "currency": "EUR",
                "memo": SPECIAL_CHARS_TEXT,
            },
        ],
        "entities": [
            {
                "namespace_id": namespace,
                "kind": kind,
                "entity_name": f"odd {index}",
                "body": as_text(body),
            }
            for namespace, kind in (
                ("", "movie"),
                ("", "profile"),
                ("north", "profile"),
                ("", "session"),
            )
            for index, body in enumerate(
                [
                    *JSON_EDGE_CASES,
                    *FILMS,
                    '{\n"public": true, "expires": -1, "age": 9223372036854775808}',
                ]
            )
        ],
        "device_states": [
            {
                "site": "#",
                "device_id": -1,
                "serial_no": b"",
                "load_avg": -0.0,
                "seen_at": BEFORE_1970,
                "alarms": [None],
                "counters": {"é": None, "z": -1},
            }
        ],
        "wide_cells": [
            {"row_key": b"", **CELL},
            {"row_key": b"", **CELL, "qualifier": b"\x80"},
            {"row_key": b"", **CELL, "ts_micros": 0},
        ],
        "wide_rows": [
            {
                "row_key": b"",
                "cells": [
                    CELL | {"cell_value": b"1"},
                    None,
                    CELL,
                    CELL | {"cell_value": None},
                ],
            }
        ],
        "file_lines": [
            row for path, lines in TEXT_FILES.items() for row in _line_rows(path, lines)
        ],
        "stored_files": [
            {"file_path": path, "modified_at": START, "content": content}
            for path, content in STORED_FILES.items()
        ],
        "documents": [
            {"doc_id": -index, "text": text}
            for index, text in enumerate([None, "", "' a_b²\r \r\n\t\n", "\u00a0"], 1)
        ],
    }


def write_with_edge_case_rows(sample_dir, output_dir):
    rows_by_table = build_edge_case_rows()
    for path in sample_dir.glob("*.parquet"):
        sample = pq.read_table(path)
        edge_cases = pa.Table.from_pylist(
            rows_by_table.get(path.stem, []), sample.schema
        )
        pq.write_table(pa.concat_tables([sample, edge_cases]), output_dir / path.name)
