import json

import pytest
from pyspark.errors import PySparkException

from millrace.jobs import documents, ingest
from millrace.operators.entities import EntityQuery
from millrace.operators.failures import BadRecordError
from tests.helpers import rows

ENTITY_SCHEMA = "namespace_id string, kind string, entity_name string, body string"


def test_entity_export_import_round_trip(spark, scratch):
    entities_df = scratch.frame(
        ENTITY_SCHEMA,
        ("", "a", 'x "1"', '{"n":2.0,"z":{"b":null,"a":[1e2]}}'),
        ("north", "a", 'x "1"', "{}"),
    )
    documents.entities_to_text(
        spark, entities_df, EntityQuery(), scratch.path("export"), shards=2
    )
    documents.text_files_to_entities(
        spark, scratch.path("export"), scratch.table(), scratch.path("errors")
    )
    assert scratch.stored("target", *entities_df.columns) == rows(entities_df)


def test_writes_rejected_entity_lines_with_error_reason(spark, scratch):
    duplicate_line = json.dumps({"key": {"kind": "a", "name": "x"}, "properties": {}})
    scratch.lines("in/1", duplicate_line, "{}")
    scratch.lines("in/2", duplicate_line)
    documents.text_files_to_entities(
        spark, scratch.path("in"), scratch.table(), scratch.path("errors")
    )
    rejected_rows = rows(spark.read.json(scratch.path("errors")), "error", "original")
    assert rejected_rows == [
        ("no complete key", "{}"),
        *[("the key is repeated", duplicate_line)] * 2,
    ]
    assert scratch.stored() == []


def test_failed_transform_preserves_existing_table(spark, scratch):
    table = scratch.table(frame=scratch.frame("id long", 1))
    entities_df = scratch.frame(ENTITY_SCHEMA, ("", "a", "x", "{}"))
    with pytest.raises(PySparkException, match="KeyError"):
        documents.entities_to_table(
            spark, entities_df, EntityQuery(), {}.__getitem__, "id long", table
        )
    assert scratch.stored() == [1]


def test_table_to_entities_rejects_unsupported_column_types(spark, scratch):
    source_df = scratch.frame("id long, tags array<string>")
    with pytest.raises(ValueError, match="cannot hold the columns tags"):
        documents.table_to_entities(
            spark, source_df, "id", "a", scratch.table(), scratch.path("errors")
        )


def test_strict_load_writes_nothing_on_invalid_record(spark, scratch):
    path = scratch.lines("in.json", {"id": 1}, {"id": "2"})
    with pytest.raises(BadRecordError, match="id is not of type long"):
        ingest.text_files_to_table(spark, path, "id long", scratch.table(), strict=True)
    assert scratch.dataset.table_names() == []


def test_load_handles_name_collisions_with_internal_columns(spark, scratch):
    column_names = ["text", "json", "row", "failure", "line", "loaded", "a.b"]
    path = scratch.lines("in.json", dict.fromkeys(column_names, 1))
    ingest.text_files_to_table(
        spark,
        path,
        ", ".join(f"`{name}` long" for name in column_names),
        scratch.table(),
    )
    assert scratch.stored() == [(1,) * len(column_names)]


@pytest.mark.parametrize("pairs", [490, 2500])
def test_schema_signatures_support_deeply_nested_json(spark, scratch, pairs):
    def build_nested_json(leaf):
        return '{"a":[' * pairs + leaf + "]}" * pairs

    bodies = [
        build_nested_json("-1E+2"),
        build_nested_json("01"),
        build_nested_json("1,"),
        build_nested_json("1") + "}",
        f"[{build_nested_json('1')}]",
    ]
    entities_df = scratch.frame(
        ENTITY_SCHEMA,
        *[("", "a", str(index), body) for index, body in enumerate(bodies)],
    )
    documents.count_entity_schemas(spark, entities_df, scratch.path("out"))
    assert rows(spark.read.json(scratch.path("out")), "schema") == [
        build_nested_json('"DOUBLE_VALUE"')
    ]
