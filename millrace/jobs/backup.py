"""Back up and restore sets of related tables.

A backup is a folder of Avro files, one ``TABLE-manifest.json`` of checksums per table, and the
summary ``export.json``, which is written last and serves as the completion marker.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace import storage
from millrace.functions.coercion import widen
from millrace.functions.columns import column, coalesce_strings
from millrace.operators.failures import fail_when, split
from millrace.operators.frames import collect_distinct_values, local_frame, union_inputs
from millrace.operators.manifests import (
    read_json_files,
    read_manifests,
    verify_checksums,
    write_manifests,
)
from millrace.operators.ordering import latest_per_key
from millrace.schemas import TableSpec, sort_by_dependency
from millrace.session import run_concurrently
from millrace.sinks.delivery import write_and_commit
from millrace.sinks.files import write_avro
from millrace.snapshots import Snapshot, StoredDatabase
from millrace.sources.formats import (
    avro_reader,
    flag_incomplete_reads,
    inspect_avro_files,
)
from millrace.sources.inputs import scan_files
from millrace.sources.listing import list_files, iter_scan_groups
from millrace.sources.patterns import FilePattern, sibling_path, parent_folder
from millrace.sources.tables import Source, read_table
from millrace.sources.text import read_position
from millrace.tables import Dataset

SUMMARY_FILE = "export.json"
MANIFEST_SUFFIX = "-manifest.json"

_SUMMARY_ENTRY_SCHEMA = (
    StructType()
    .add("name", "string", False)
    .add("manifestFile", "string", False)
    .add("spec", "string")
)
_SUMMARY_SCHEMA = StructType().add(
    "tables", ArrayType(_SUMMARY_ENTRY_SCHEMA, False), False
)


def build_file_manifests(spark: SparkSession, root: str, output: str) -> None:
    """Write ``FOLDER-manifest.json`` for each folder in ``root``, to verify a copy of it later."""
    folder = F.substring_index("file_path", "/", 1)
    files_df = list_files(spark, FilePattern(root, "*/**"), markers=True).select(
        "file_path",
        F.concat(folder, F.lit(MANIFEST_SUFFIX)).alias("manifest"),
        F.substr("file_path", F.length(folder) + 2).alias("name"),
    )
    write_manifests(files_df, root, output)


def verify_backups(spark: SparkSession, pattern: str) -> DataFrame:
    """Verify every file listed in the matching manifests and return all results.

    ``backup`` is the manifest's folder, and ``backup_ok`` is true if all of its entries passed.
    """
    manifest_glob = FilePattern.parse(pattern)
    listing_df = list_files(spark, FilePattern(manifest_glob.root, "**"), markers=True)
    entries_df = read_manifests(
        listing_df.where(manifest_glob.matches(F.col("file_path"))), manifest_glob.root
    )
    checked_df = verify_checksums(entries_df, listing_df, manifest_glob.root)
    results_df = checked_df.withColumn("backup", parent_folder("manifest")).checkpoint()
    status_df = results_df.groupBy("backup").agg(
        F.every(F.col("status") == "ok").alias("backup_ok")
    )
    return results_df.join(status_df, "backup", "left")


def export_database(
    spark: SparkSession,
    sources: Mapping[str, Source],
    specs: Sequence[TableSpec],
    output: str,
    subset: Sequence[str] = (),
    related_tables: bool = False,
) -> None:
    """Back up all tables or a ``subset``, excluding generated columns.

    A subset must include the tables it references, unless ``related_tables`` is set to add them.
    """
    selected = sort_by_dependency(specs, subset)
    if (
        subset
        and not related_tables
        and (missing := {spec.name for spec in selected} - set(subset))
    ):
        raise ValueError(
            f"the export also needs the tables {', '.join(sorted(missing))}"
        )
    if storage.exists(storage.join(output, SUMMARY_FILE)):
        raise FileExistsError(f"{output} already holds a backup")

    # Reading a table pins its version, so open all tables before copying any of them.
    source_dfs = {spec.name: read_table(spark, sources[spec.name]) for spec in selected}

    def export_table(spec: TableSpec) -> list[tuple[str, str, str]]:
        df = source_dfs[spec.name].select(
            [column(field.name) for field in spec.stored_fields]
        )
        filenames = write_and_commit(
            output, partial(write_avro, df), place=lambda name: f"{spec.name}-{name}"
        )
        return [(spec.name + MANIFEST_SUFFIX, name, name) for name in filenames]

    files_per_table = run_concurrently(
        spark, [partial(export_table, spec) for spec in selected]
    )
    files = [file for table_files in files_per_table for file in table_files]
    write_manifests(
        local_frame(spark, files, "manifest string, name string, file_path string"),
        output,
        output,
    )
    summary_entries = [
        {
            "name": spec.name,
            "manifestFile": spec.name + MANIFEST_SUFFIX,
            "spec": json.dumps(spec.to_json()),
        }
        for spec in selected
    ]
    storage.write_json(storage.join(output, SUMMARY_FILE), {"tables": summary_entries})


def export_database_as_of(
    spark: SparkSession,
    database: StoredDatabase,
    specs: Sequence[TableSpec],
    output: str,
    snapshot_time: str | None = None,
    on_start: Callable[[Snapshot], object] | None = None,
) -> None:
    """Back up tables as of the latest commit, or the latest at or before an ISO ``snapshot_time``.

    Concurrent writers are not blocked. ``on_start`` is called with the snapshot before any table
    is read, for example to start capturing the changes committed after it.
    """
    snapshot = database.snapshot(
        None if snapshot_time is None else _parse_snapshot_time(snapshot_time)
    )
    if on_start:
        on_start(snapshot)
    tables = {spec.name: snapshot.read(spark, spec.name, spec.schema) for spec in specs}
    export_database(spark, tables, specs, output)


def _parse_snapshot_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    if timestamp > datetime.now(UTC):
        raise ValueError(f"the snapshot time {text} is in the future")
    return timestamp


def import_database(
    spark: SparkSession,
    folder_pattern: str,
    target: Dataset,
    specs: Sequence[TableSpec] = (),
) -> DataFrame:
    """Restore all completed backups in the matching folders, upserting by key, parent tables first.

    ``specs`` defines the target tables and defaults to the specs stored in the backups. A whole
    backup is rejected if any listed file fails verification or type conversion. Duplicate keys are
    resolved by greatest file path, then by last position in the file. Returns each rejected
    ``backup`` and its ``reason``.
    """
    summary_glob = FilePattern.parse(storage.join(folder_pattern, SUMMARY_FILE))
    root = summary_glob.root
    listing_df = list_files(spark, FilePattern(root, "**"), markers=True)
    tables_df = _list_backup_tables(summary_glob, listing_df).checkpoint()

    backup_specs = [
        TableSpec.from_json(json.loads(text))
        for (text,) in collect_distinct_values(tables_df, "spec")
        if text
    ]
    specs_by_name = {spec.name: spec for spec in [*backup_specs, *specs]}
    has_spec = F.col("table_name").isin(list(specs_by_name))
    tables_df = fail_when(
        tables_df, "summary", F.when(~has_spec, "there is no such target table")
    )

    files_df = _inspect_manifest_files(
        split(tables_df).good, listing_df, root
    ).checkpoint()
    verified_df = files_df.join(
        _get_backup_failures(tables_df, files_df), "backup", "left_anti"
    )
    dry_run_dfs = _read_records(verified_df, root, specs_by_name, tolerant=True)
    rejected_df = _get_backup_failures(
        tables_df, files_df, _validate_records(verified_df, list(dry_run_dfs.values()))
    ).checkpoint()

    records_by_table = _read_records(
        files_df.join(rejected_df, "backup", "left_anti"),
        root,
        specs_by_name,
        tolerant=False,
    )
    for spec in sort_by_dependency(specs_by_name.values()):
        table = target.keyed(spec.name, spec.keys)
        table.create(spec.schema)
        if spec.name in records_by_table:
            ranked_df = records_by_table[spec.name].select("row.*", "_rank")
            table.upsert(
                spec.complete(latest_per_key(ranked_df, spec.keys, F.col("_rank")))
            )
    return rejected_df


def _list_backup_tables(summary_glob: FilePattern, listing_df: DataFrame) -> DataFrame:
    """Return one row per backup and table, with the manifest path in ``file_path``."""
    path = F.col("file_path")
    summaries_df = listing_df.where(summary_glob.matches(path)).withColumn(
        "backup", parent_folder(path)
    )
    parsed_df = read_json_files(summaries_df, summary_glob.root, _SUMMARY_SCHEMA)
    entries_df = parsed_df.select("*", F.explode_outer("row.tables").alias("entry"))
    tables_df = entries_df.where(
        F.col("entry").isNotNull() | F.col("failure").isNotNull()
    ).select(
        "backup",
        "failure",
        "entry.spec",
        F.col("entry.name").alias("table_name"),
        F.coalesce(sibling_path(path, F.col("entry.manifestFile")), path).alias(
            "file_path"
        ),
    )
    joined_df = tables_df.join(listing_df, "file_path", "left")
    return fail_when(
        joined_df, "manifest", F.when(F.col("size_bytes").isNull(), "missing")
    )


def _inspect_manifest_files(
    tables_df: DataFrame, listing_df: DataFrame, root: str
) -> DataFrame:
    entries_df = read_manifests(
        tables_df.select("backup", "table_name", "file_path"), root
    )
    checked_df = verify_checksums(entries_df, listing_df, root).withColumn(
        "file_path", F.coalesce("file_path", "manifest")
    )
    return inspect_avro_files(
        fail_when(checked_df, "checksum", F.nullif("status", F.lit("ok"))), root
    )


def _get_backup_failures(*checked_dfs: DataFrame) -> DataFrame:
    reason = F.concat_ws(": ", "file_path", "failure.error").alias("reason")
    failures_df = union_inputs(
        *[split(df).bad.select("backup", reason) for df in checked_dfs]
    )
    return failures_df.groupBy("backup").agg(F.min("reason").alias("reason"))


def _read_records(
    files_df: DataFrame, root: str, specs: Mapping[str, TableSpec], tolerant: bool
) -> dict[str, DataFrame]:
    """Read each table's records into a ``row`` struct, with any conversion error in ``problem``."""
    dfs_by_table = defaultdict(list)
    for (name, writer_schema), paths in iter_scan_groups(
        files_df, "table_name", "writer_schema"
    ):
        reader = avro_reader(files_df.sparkSession).options(
            avroSchema=writer_schema, ignoreCorruptFiles=tolerant
        )
        records_df = scan_files(files_df.sparkSession, reader, root, paths)
        row, error = _convert_to_spec(records_df.schema["record"].dataType, specs[name])
        rank = F.struct("file_path", read_position())
        dfs_by_table[name].append(
            records_df.select("file_path", rank, row, error).toDF(
                "file_path", "_rank", "row", "problem"
            )
        )
    return {name: union_inputs(*dfs) for name, dfs in dfs_by_table.items()}


def _convert_to_spec(
    source_schema: StructType, spec: TableSpec
) -> tuple[Column, Column]:
    errors = [
        F.lit(f"unknown column {name}")
        for name in source_schema.names
        if name not in spec.schema.names
    ]
    values = []
    for field in spec.stored_fields:
        value = F.lit(None).cast(field.dataType)
        if field.name in source_schema.names:
            source_value = F.col("record")[field.name]
            value = widen(
                source_value, source_schema[field.name].dataType, field.dataType
            )
            reason = f"{field.name} cannot become {field.dataType.simpleString()}"
            errors.append(F.when(source_value.isNotNull() & value.isNull(), reason))
        values.append(value.alias(field.name))
    return F.struct(*values), coalesce_strings(errors)


def _validate_records(
    files_df: DataFrame, record_dfs: Sequence[DataFrame]
) -> DataFrame:
    empty_df = local_frame(
        files_df.sparkSession, [], "file_path string, problem string"
    )
    combined_df = union_inputs(
        empty_df, *[df.select(empty_df.columns) for df in record_dfs]
    )
    file_stats_df = combined_df.groupBy("file_path").agg(
        F.count("*").alias("count"), F.min("problem").alias("problem")
    )
    return fail_when(
        flag_incomplete_reads(files_df, file_stats_df), "convert", F.col("problem")
    )
