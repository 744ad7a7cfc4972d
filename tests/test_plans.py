"""Check each plan against its row-by-row model and SQL, using sample tables plus edge-case rows."""

import json
import math
import re
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import duckdb
import pytest

from millrace.plans import all_plans, get_plan_sql
from tests.helpers import run_in_background
from tests.models import MODELS
from tests.models.messages import with_attributes
from tests.models.support import Data, assert_same_rows, cells, dump_json, parse

PLANS = all_plans()
STATED_IN_SQL = [name for name, plan in PLANS.items() if get_plan_sql(plan)]


@pytest.fixture(scope="module")
def result(spark, data_dir, request):
    """Return a result lookup by plan name. Selected tests' plans start in the background."""

    def run_plan(name):
        return PLANS[name](spark, data_dir).toArrow()

    callspecs = [
        item.callspec
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    futures = run_in_background(
        spark,
        {
            spec.params["name"]: partial(run_plan, spec.params["name"])
            for spec in callspecs
        },
    )
    return lambda name: futures[name].result() if name in futures else run_plan(name)


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_share(count, total, fraction):
    assert (
        abs(count - total * fraction)
        <= 5 * math.sqrt(total * fraction * (1 - fraction)) + 1
    )


def test_every_plan_has_reference_model_or_sql():
    assert PLANS.keys() == {*MODELS, *STATED_IN_SQL}


@pytest.mark.parametrize("name", MODELS)
def test_plan_matches_reference_model(result, data_dir, name):
    MODELS[name].check(result(name), data_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_plan_matches_reference_sql(result, database, name):
    actual = result(name)
    expected = database.sql(get_plan_sql(PLANS[name])).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *[
            [list(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        ]
    )


@pytest.mark.parametrize(
    "name", ["text_files_to_messages", "text_file_stream_to_messages"]
)
def test_published_lines_have_unique_message_ids(result, name):
    ids = result(name)["message_id"].to_pylist()
    assert len(set(ids) - {None}) == len(ids)


def test_generated_records_are_in_range_and_uniform(result):
    records = result("generate_records").to_pylist()
    assert len({record["event_id"] for record in records}) == len(records)
    for record in records:
        assert re.fullmatch(
            r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", record["event_id"]
        )
        assert 1709251200_000 <= record["event_time"] < 1709337600_000
        assert [0 <= int(octet) <= 255 for octet in record["ipv4"].split(".")] == [
            True
        ] * 4
        assert 100 <= record["score"] <= 10_000
    combinations = Counter(
        (row["quest"], row["completed"], row["score"] <= 5050) for row in records
    )
    assert len(combinations) == 12
    for count in combinations.values():
        assert_share(count, len(records), 1 / 12)


def test_tfrecord_splits_match_configured_fractions(result):
    split_counts = Counter(result("table_to_tfrecords")["split"].to_pylist())
    assert split_counts.keys() == {"train", "test", "val"}
    for name, fraction in {"train": 0.8, "test": 0.1, "val": 0.1}.items():
        assert_share(split_counts[name], split_counts.total(), fraction)


def test_card_tokens_map_one_to_one_without_leaking_digits(result, data_dir):
    lines = {
        (row.file_path, row.line_no): row.line for row in Data(data_dir).lines("cards/")
    }
    tokens = defaultdict(set)
    for row in result("deidentify_csv_stream").to_pylist():
        tokens[
            re.sub(r"\D", "", cells(lines[row["file_path"], row["line_no"]])[1])
        ].add(row["card_token"])
    assert tokens.pop("") == {None}
    assert (
        len(set().union(*tokens.values()))
        == sum(map(len, tokens.values()))
        == len(tokens)
    )
    assert not any(digits in token for digits, (token,) in tokens.items())


def test_tokenized_emails_remain_valid_join_keys(result, data_dir):
    emails = {row.account_id: row.email or None for row in Data(data_dir).accounts}
    pairs = {
        (emails[row["account_id"]], row["email"])
        for row in result("deidentify_table").to_pylist()
    }
    assert len(pairs) == len(set(emails.values())) == len({token for _, token in pairs})
    assert all(re.fullmatch("[0-9a-f]{64}", token) for email, token in pairs if email)


def test_search_documents_preserve_log_fields_and_embed_entry_as_message(
    result, data_dir
):
    entries = {
        message.message_id: with_attributes(message)
        for message in Data(data_dir).topic("logs")
    }
    for row in result("messages_to_search_index").to_pylist():
        document, entry = parse(row["doc"]), entries[row["message_id"]]
        assert dump_json(parse(document["message"])) == dump_json(entry)
        assert document["data_stream"] == {
            "type": "logs",
            "dataset": "audit",
            "namespace": "default",
        }
        assert all(
            document[name] == entry[name]
            for name in entry.keys() - {"timestamp", "message"}
        )


def test_inspection_redacts_pii_and_preserves_other_text(result, data_dir):
    originals = {row.doc_id: row.text for row in Data(data_dir).documents}
    finding_counts = Counter()
    for row in result("deidentify_by_inspection").to_pylist():
        finding_counts.update(row["finding_kinds"] or [])
        if not row["finding_count"]:
            assert row["text"] == originals[row["doc_id"]]
            continue
        segments = re.split(
            "|".join(rf"\[{kind}\]" for kind in row["finding_kinds"]), row["text"]
        )
        assert len(segments) == row["finding_count"] + 1
        assert re.fullmatch(
            r"[^\n]{7,60}".join(map(re.escape, segments)), originals[row["doc_id"]]
        )
    all_text = "\n".join(
        filter(None, result("deidentify_by_inspection")["text"].to_pylist())
    )
    assert not re.search(
        r"\w@\w+\.\w|\d{13}|\d+(\.\d+){3}|\d{3}-\d{4}|(?i:token) = ", all_text
    )
    assert finding_counts.keys() >= {
        "EMAIL_ADDRESS",
        "CARD_NUMBER",
        "IP_ADDRESS",
        "PHONE_NUMBER",
    }
