import base64
import csv
import hmac
import io
import json
import re
import struct
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace.functions import binary, json_text, json_values, privacy, times
from millrace.functions.coercion import coerce, widen
from millrace.functions.csv_text import DIALECTS, Dialect, split_cells
from tests.builders import minutes_after_start

few_examples = settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

texts = st.text('"\\{}[],: \taé\n\x01\U0001f600', max_size=6)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts
)
values = st.recursive(
    scalars, lambda inner: st.lists(inner) | st.dictionaries(texts, inner), max_leaves=8
)


@few_examples
@given(
    st.lists(
        st.dictionaries(texts | st.just("wanted"), values, max_size=4), min_size=20
    ),
    st.booleans(),
)
def test_json_objects_round_trip_through_member_maps(scratch, objects, pretty):
    def build_json_exprs(text):
        rebuilt = json_text.object_from_map(json_text.members(text))
        return F.struct(
            rebuilt, json_text.compact(text), json_text.member(text, "wanted")
        )

    serialized = [
        json.dumps(value, indent=1 if pretty else None, ensure_ascii=pretty)
        for value in objects
    ]
    for value, (rebuilt, compact, extracted) in zip(
        objects, scratch.evaluate(build_json_exprs, *serialized), strict=True
    ):
        assert repr(json.loads(rebuilt)) == repr(value)
        assert compact == json.dumps(value, separators=(",", ":"), ensure_ascii=pretty)
        assert (extracted and [json.loads(extracted)]) == (
            [value["wanted"]] if "wanted" in value else None
        )


def test_members_preserves_raw_json_text(scratch):
    text = '{"a": 2.0, "b": [1e2, "\\u00e9"], "a": 0.1234567890123456789012345678901234567890}'
    assert scratch.evaluate(json_text.members, text, "[1]", None) == [
        {"a": "0.1234567890123456789012345678901234567890", "b": '[1e2, "\\u00e9"]'},
        None,
        None,
    ]


def test_large_json_round_trips_without_truncation(scratch):
    value = {"text": 'a"\\ ' * 100_000, "items": [{"n": 1}] * 50_000, "last": True}
    (rebuilt,) = scratch.evaluate(
        lambda text: json_text.object_from_map(
            json_text.members(json_text.compact(text))
        ),
        json.dumps(value),
    )
    assert json.loads(rebuilt) == value


def test_parse_requires_exactly_one_valid_json_value(scratch):
    valid = [" {} ", "null", "1"]
    invalid = ["", "{} x", "{}}", "{},{}", "{}]", "1,", "{'a':1}", "NaN", None]
    parsed = scratch.evaluate(
        lambda text: json_values.parse(text).isNotNull(), *valid, *invalid
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    "kind, fitting, unfit",
    [
        ("int", "-2147483648", "2147483648"),
        ("decimal(5,2)", "1.5", '"1.5"'),
        ("binary", '"AA=="', '"%%"'),
        ("date", '"2024-02-29"', '"2023-02-29"'),
        ("map<string,array<boolean>>", '{"a":[null,true]}', '{"a":[0]}'),
        ("array<struct<`a b`:long not null>>", '[null,{"a b":1}]', '[{"A B":1}]'),
    ],
)
def test_type_mismatches_are_detected_at_any_depth(scratch, kind, fitting, unfit):
    data_type = DataType.fromDDL(kind)

    def get_mismatch_reason(text):
        return json_values.type_mismatch_reason(
            F.parse_json(text),
            json_values.typed(F.parse_json(text), data_type),
            data_type,
        )

    assert list(
        map(bool, scratch.evaluate(get_mismatch_reason, fitting, "null", unfit))
    ) == [
        False,
        False,
        True,
    ]


@few_examples
@given(
    st.lists(st.lists(st.text('", ;a\\é'), min_size=2), min_size=20),
    st.sampled_from(",;\t|^"),
)
def test_split_cells_round_trips_csv_writer_output(scratch, records, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    parsed = scratch.evaluate(
        lambda line: split_cells(line, Dialect(delimiter)),
        *buffer.getvalue().splitlines(),
    )
    assert parsed == records


def test_split_cells_handles_escapes_and_malformed_quotes(scratch):
    parsed = scratch.evaluate(
        lambda line: split_cells(line, DIALECTS["Oracle"]), r'a\,b,"c\"d"', '"a', '"a"b'
    )
    assert parsed == [["a,b", 'c"d'], None, None]


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            "long",
            {
                '"9007199254740993"': 9007199254740993,
                "-12.7": -12,
                "1e3": 1000,
                '" 1"': None,
                "true": None,
            },
        ),
        ("decimal(38,9)", {"0.0000000005": Decimal("1e-9"), '"1e40"': None}),
        ("boolean", {'"Yes"': True, '"1"': False, "2": True, "0.0": False, "{}": None}),
        (
            "date",
            {'"2024-02-29T23:30:00-01:00"': date(2024, 3, 1), '"29.2.2024"': None},
        ),
        (
            "string",
            {'{"b": 1, "a": [ ]}': '{"b":1,"a":[]}', "null": None, '"null"': "null"},
        ),
    ],
)
def test_json_values_are_coerced_to_target_type(scratch, kind, cases):
    assert scratch.evaluate(
        lambda value: coerce(value, DataType.fromDDL(kind)), *cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    "source, target, value, expected",
    [
        ("int", "long", 1, 1),
        ("long", "int", 1, None),
        ("double", "float", 0.5, None),
        ("string", "long", "12", 12),
        ("array<string>", "array<date>", ["never"], None),
        ("decimal(5,2)", "decimal(5,1)", Decimal("0.25"), None),
    ],
)
def test_widen_returns_null_for_narrowing_or_invalid_casts(
    scratch, source, target, value, expected
):
    types = DataType.fromDDL(source), DataType.fromDDL(target)
    assert scratch.evaluate(
        lambda column: widen(column, *types), value, kind=source
    ) == [expected]


def test_folder_names_use_window_end_time(scratch):
    def format_path(time):
        return times.format_folder_template(
            times.window_end(time, "5m"), "logs/YYYY/MM/DD/HH-mm"
        )

    paths = scratch.evaluate(
        format_path,
        minutes_after_start(-3),
        minutes_after_start(0),
        minutes_after_start(3),
        kind="timestamp",
    )
    assert paths == [
        "logs/2024/02/29/23-55",
        "logs/2024/03/01/00-00",
        "logs/2024/03/01/00-05",
    ]
    for duration in ("0m", "5", "1d"):
        with pytest.raises(ValueError):
            times.parse_window_seconds(duration)


def test_big_endian_ieee754_and_base64_encoding(scratch):
    assert scratch.evaluate(
        lambda number: binary.to_big_endian_bytes(number, 2), -2, None, kind="short"
    ) == [b"\xff\xfe", None]
    assert scratch.evaluate(
        lambda number: binary.to_ieee754_bytes(number, 4), -1.5, kind="float"
    ) == [struct.pack(">f", -1.5)]
    assert scratch.evaluate(binary.to_base64, bytes(200), kind="binary") == [
        base64.b64encode(bytes(200)).decode()
    ]


# The secrets and PII below are synthetic test data.
@pytest.mark.parametrize("secret", [b"short", b"long" * 30])
def test_tokens_match_hmac_sha256(scratch, secret):
    token = hmac.new(secret, b"1234", "sha256").hexdigest()
    assert scratch.evaluate(
        privacy.tokenize(secret, digits_only=True), "12-34", "none"
    ) == [token, None]


def test_query_plan_does_not_leak_token_secret(spark, capsys):
    def get_query_plan(secret):
        spark.range(1).select(
            privacy.tokenize(secret)(F.col("id").cast("string"))
        ).explain(True)
        return re.sub(r"#\d+", "", capsys.readouterr().out)

    assert get_query_plan(b"one made-up secret") == get_query_plan(b"another")


def test_pii_inspector_can_tokenize_findings(scratch):
    inspector = privacy.PiiInspector(rules={"IP_ADDRESS": privacy.tokenize(b"made up")})
    token = hmac.new(b"made up", b"192.0.2.1", "sha256").hexdigest()
    redacted = scratch.evaluate(inspector, "192.0.2.1, a@example.org", "none", None)
    assert redacted == [f"{token}, [EMAIL_ADDRESS]", "none", None]


def test_members_preserves_raw_json_text_at_any_depth(scratch):
    values = {
        "a": "2.0",
        "b}": "[ " * 300 + '"]\\",:"' + "]" * 300,
        "c": '{"z":1, "a":1E2}',
    }
    text = (
        " { "
        + " , ".join(f'"{name}" : {value}' for name, value in values.items())
        + " } "
    )
    assert scratch.evaluate(json_text.members, text) == [values]


def test_pii_inspector_redacts_only_detected_pii(scratch):
    cases = {
        "Write to zoë.a@mail.example.com.": "Write to [EMAIL_ADDRESS].",
        "+1 (555) 555-0100 or 192.0.2.1!": "[PHONE_NUMBER] or [IP_ADDRESS]!",
        'token = "made-up", 000-00-0000': "[CREDENTIAL], [SOCIAL_SECURITY_NUMBER]",
        "0000 1111 2222 3333 on XX00 0000 0000 0000 0000 00": "0000*************** on [IBAN]",
        "version 1.2.3.4.5 of 2024-02-29, 999.1.1.1, a @ b": None,
    }
    inspector = privacy.PiiInspector(rules={"CARD_NUMBER": privacy.mask(4)})
    expected = [redacted or text for text, redacted in cases.items()]
    assert scratch.evaluate(inspector, *cases, None) == [*expected, None]


def test_member_matches_only_exact_top_level_key(scratch):
    texts = [
        '{"a":1,"x\\"a":2}',
        '{"a":1,"b":{"a":2}}',
        '{"b":{"a":2}}',
        '{"a":2,"\\u0061":1}',
    ]
    assert scratch.evaluate(lambda text: json_text.member(text, "a"), *texts) == [
        "1",
        "1",
        None,
        "1",
    ]


def test_merge_objects_deduplicates_keys(scratch):
    merged = scratch.evaluate(
        lambda text: json_text.merge_objects(text, F.lit('{"a":2}')),
        " { } ",
        '{"b":{}}',
        '{"a":1.0,"b":1.0}',
    )
    assert merged == ['{"a":2}', '{"b":{},"a":2}', '{"a":2,"b":1.0}']
