"""Tests for exports, imports and archiving. All corrupt content is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.csv_text import Dialect
from millrace.jobs.archiving import Archive, archive_partitions
from millrace.jobs.backup import export_database, import_database, verify_backups
from millrace.jobs.csv_import import import_csv_manifest
from millrace.operators.csv_records import TextFormat
from millrace.operators.failures import BadRecordError
from millrace.schemas import TableSpec, load_schema
from millrace.sinks.tables import write_table
from millrace.sources.formats import read_avro, read_parquet
from millrace.tables import Table
from tests.builders import minutes_after_start
from tests.helpers import rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def shop(scratch):
    """Return sources and specs for a parent table with many column types and its empty child."""
    item = (
        1,
        2,
        Decimal("1.50"),
        date(1, 1, 1),
        minutes_after_start(0),
        b"\0",
        ["a", None],
        3,
    )
    schema = (
        "id long, twice long, price decimal(5,2), day date, at timestamp, raw binary, "
        "tags array<string>, tiny byte"
    )
    sources = {
        "items": scratch.frame(schema, item),
        "sales": scratch.frame("id long, item long"),
    }
    specs = [
        TableSpec("sales", sources["sales"].schema, ["id"], {"items": ["item"]}),
        TableSpec(
            "items", sources["items"].schema, ["id"], generated={"twice": "id * 2"}
        ),
    ]
    return sources, specs


def test_restore_is_self_contained_and_idempotent(spark, scratch, shop):
    export_database(spark, *shop, scratch.path("backup"))
    assert "twice" not in read_avro(spark, scratch.path("backup/items-*.avro")).columns
    assert read_avro(spark, scratch.path("backup/sales-*.avro")).columns == [
        "id",
        "item",
    ]
    for _ in range(2):
        assert import_database(spark, scratch.path("backup"), scratch.dataset).isEmpty()
    assert (scratch.stored("items"), scratch.stored("sales")) == (
        rows(shop[0]["items"]),
        [],
    )


def test_restores_table_with_underscore_prefix(spark, scratch):
    audit_df = scratch.frame("id long", 1)
    specs = [TableSpec("_audit", audit_df.schema, ["id"])]
    export_database(spark, {"_audit": audit_df}, specs, scratch.path("backup"))
    assert import_database(spark, scratch.path("backup"), scratch.dataset).isEmpty()
    assert scratch.stored("_audit") == [1]


def test_export_requires_parent_tables_and_writes_no_summary_on_failure(
    spark, scratch, shop
):
    sources, specs = shop
    with pytest.raises(ValueError, match="also needs the tables items"):
        export_database(spark, sources, specs, scratch.path("backup"), ["sales"])
    with pytest.raises(FileNotFoundError):
        export_database(
            spark,
            sources | {"sales": scratch.table("missing")},
            specs,
            scratch.path("backup"),
        )
    assert not storage.exists(scratch.path("backup/export.json"))


def test_corrupt_file_invalidates_entire_backup(spark, scratch, shop):
    export_database(spark, *shop, scratch.path("backup"))
    (entry,) = storage.read_json(scratch.path("backup/sales-manifest.json"))["files"]
    scratch.file(f"backup/{entry['name']}", "damaged")
    verification_df = verify_backups(spark, scratch.path("backup/*-manifest.json"))
    assert rows(verification_df, "status", "backup_ok") == [
        ("mismatch", False),
        ("ok", False),
    ]
    rejected_df = import_database(spark, scratch.path("backup"), scratch.dataset)
    assert (rows(rejected_df, "reason"), scratch.stored("items")) == (
        [f"{entry['name']}: mismatch"],
        [],
    )


def test_restore_rejects_numeric_type_narrowing(spark, scratch):
    source_df = scratch.frame("id long", 1)
    export_database(
        spark,
        {"t": source_df},
        [TableSpec("t", source_df.schema, ["id"])],
        scratch.path("backup"),
    )
    narrow_spec = TableSpec("t", load_schema("id int"), ["id"])
    (reason,) = rows(
        import_database(spark, scratch.path("backup"), scratch.dataset, [narrow_spec]),
        "reason",
    )
    assert reason.endswith("id cannot become int")


@pytest.mark.parametrize(
    "table, column, kind, error",
    [
        ("other", "id", "INT64", "unknown table"),
        ("items", "colour", "STRING", "unknown or generated"),
        ("items", "twice", "INT64", "unknown or generated"),
        ("items", "id", "STRING", "not of type"),
        ("items", "day", "DATE", "lack a key"),
    ],
)
def test_csv_import_rejects_invalid_manifest(
    spark, scratch, shop, table, column, kind, error
):
    entry = {
        "table_name": table,
        "file_patterns": [],
        "columns": [{"column_name": column, "type_name": kind}],
    }
    with pytest.raises(ValueError, match=error):
        import_csv_manifest(
            spark,
            scratch.file("manifest.json", {"tables": [entry]}),
            scratch.dataset,
            shop[1],
        )


def test_csv_import_applies_text_format_options(spark, scratch):
    spec = TableSpec(
        "t",
        load_schema("id long, name string, day date, twice long"),
        ["id"],
        generated={"twice": "id * 2"},
    )
    manifest_path = scratch.file(
        "manifest.json",
        {"tables": [{"table_name": "t", "file_patterns": [scratch.path("in/*")]}]},
    )
    text_format = TextFormat(
        Dialect("|", header=False), null_text="NULL", date_format="d.M.yyyy"
    )
    scratch.lines("in/1", "1|first|29.2.2024|", "1|NULL")
    import_csv_manifest(
        spark, manifest_path, scratch.dataset, [spec], text_format=text_format
    )
    scratch.lines("in/2", "2|b|1.1.2024", "3|c|never")
    with pytest.raises(BadRecordError, match="bad day"):
        import_csv_manifest(
            spark, manifest_path, scratch.dataset, [spec], text_format=text_format
        )
    assert scratch.stored("t") == [(1, None, date(2024, 2, 29), 2)]


def add_entries(scratch, *entries):
    df = scratch.frame("id long, at timestamp, modified_at timestamp", *entries)
    write_table(df, scratch.table(), partition_by_day_of="at")
    return {"ledger": scratch.table()}


def test_archive_resumes_after_interrupted_run(spark, scratch, monkeypatch):
    cold_rows = [
        (entry_id, minutes_after_start(0), minutes_after_start(0))
        for entry_id in range(50)
    ]
    tables = add_entries(
        scratch,
        *cold_rows,
        (50, None, minutes_after_start(0)),
        (51, minutes_after_start(-MINUTES_PER_DAY), minutes_after_start(1)),
    )
    archive = Archive(scratch.path("archive"), rows_per_file=20)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "drop_partitions", None)
        archive_partitions(spark, tables, archive, minutes_after_start(0), purge=True)
    assert len(scratch.stored()) == 52
    original_mtimes = {
        name: entry.mtime_ns
        for name, entry in storage.list_data_files(archive.location).items()
    }

    archive_partitions(spark, tables, archive, minutes_after_start(0), purge=True)
    assert scratch.stored("target", "id") == [50, 51]
    assert original_mtimes == {
        name: entry.mtime_ns
        for name, entry in storage.list_data_files(archive.location).items()
    }
    assert rows(archive.catalog.read(spark), "partition_id", F.size("files")) == [
        ("20240229", 3),
        ("__NULL__", 1),
    ]
    archived_df = read_parquet(spark, scratch.path("archive/ledger/at=20240229"))
    assert (archived_df.columns, archived_df.count()) == (
        ["id", "at_pkey", "modified_at"],
        50,
    )


def test_does_not_purge_unarchived_rows(spark, scratch):
    def run_archive(if_exists, purge=True):
        archive = Archive(scratch.path("archive"), "avro", if_exists)
        return rows(
            archive_partitions(spark, tables, archive, timedelta(days=1), purge=purge),
            "exported",
        )

    tables = add_entries(scratch, (1, minutes_after_start(0), minutes_after_start(0)))
    assert run_archive("skip", purge=False) == [True]
    add_entries(scratch, (2, minutes_after_start(0), minutes_after_start(0)))
    assert run_archive("skip") == [False]
    with pytest.raises(FileExistsError):
        run_archive("fail")
    assert scratch.stored("target", "id") == [1, 2]
    assert (run_archive("overwrite"), scratch.stored()) == ([True], [])


def test_archive_preserves_duplicate_rows_across_files(spark, scratch):
    tables = add_entries(
        scratch, *[(1, minutes_after_start(0), minutes_after_start(0))] * 30
    )
    archive = Archive(scratch.path("archive"), rows_per_file=10)
    archive_partitions(spark, tables, archive, minutes_after_start(0), purge=True)
    assert (scratch.stored(), read_parquet(spark, archive.location).count()) == ([], 30)


def test_archive_supports_folder_renaming_partition_filters_and_unpartitioned_tables(
    spark, scratch
):
    tables = add_entries(
        scratch,
        (1, minutes_after_start(0), minutes_after_start(0)),
        (2, minutes_after_start(-MINUTES_PER_DAY), minutes_after_start(0)),
    )
    tables["plain"] = scratch.table(
        "plain", scratch.frame("modified_at timestamp", minutes_after_start(0))
    )
    archive = Archive(scratch.path("archive"), rename_folders=True)
    archive_partitions(
        spark,
        tables,
        archive,
        minutes_after_start(0),
        partition_pattern=".*29|__.*",
        purge=True,
    )
    assert rows(archive.catalog.read(spark), "files") == [
        ["ledger/at_pid=20240229/part-00000.parquet"],
        ["plain/part-00000.parquet"],
    ]
    assert "at" in read_parquet(spark, scratch.path("archive/ledger")).columns
    assert (scratch.stored("target", "id"), len(scratch.stored("plain"))) == ([2], 1)
