"""Plans that create, verify and restore backups, and import CSV files into a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.jobs import backup
from millrace.jobs.csv_import import import_csv_manifest
from millrace.operators.frames import broadcast_if_small, union_inputs
from millrace.operators.manifests import read_manifests
from millrace.operators.merges import compare_tables
from millrace.plans.workspace import Workspace
from millrace.schemas import TableSpec, load_schema
from millrace.sources.formats import avro_reader
from millrace.sources.listing import list_files
from millrace.sources.patterns import FilePattern

DEPOTS = "depot_id long, label string, opened_on date"
BINS = "bin_id long, depot_id long, slots long, checked_at timestamp"

# Columns of an account import file, in file order.
IMPORT_COLUMNS = {
    "account_id": "INT64",
    "holder": "STRING(MAX)",
    "score": "FLOAT64",
    "active": "BOOL",
    "opened_on": "DATE",
    "updated_at": "TIMESTAMP",
    "avatar": "BYTES(MAX)",
}


def _load_related_tables(
    workspace: Workspace, foreign_keys: Mapping[str, Mapping]
) -> tuple[dict[str, DataFrame], list[TableSpec]]:
    """Return the input tables and their specs, using each table's first column as its key."""
    tables = {name: workspace.input(name) for name in foreign_keys}
    return (
        tables,
        [
            TableSpec(name, df.schema, df.columns[:1], foreign_keys[name])
            for name, df in tables.items()
        ],
    )


def _manifest_subject() -> Column:
    return F.regexp_extract("manifest", rf"([^/]*){backup.MANIFEST_SUFFIX}\z", 1)


def build_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write checksum manifests for the ``plain`` and ``packed`` folders and return the entries."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path("manifests")
    backup.build_file_manifests(
        spark, workspace.stored_files("plain", "packed"), output_path
    )
    return read_manifests(
        list_files(spark, FilePattern(output_path, "*.json")), output_path
    ).select(
        _manifest_subject().alias("folder"),
        F.col("name").alias("file_name"),
        F.col("entry_no").cast("long"),
        "md5",
    )


def verify_backup_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the stored backups and return one row per manifest entry or unreadable manifest."""
    workspace = Workspace(spark, data_dir)
    verification_df = backup.verify_backups(
        spark, f"{workspace.stored_files('backup')}/backup/*/*{backup.MANIFEST_SUFFIX}"
    )
    return verification_df.select(
        F.col("backup").alias("backup_set"),
        _manifest_subject().alias("table_name"),
        F.col("name").alias("file_name"),
        "status",
        "size_bytes",
    )


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the ledger and the referenced accounts table, and return records with file names."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path("backup")
    foreign_keys = {
        "accounts": {"accounts": ["parent_id"]},
        "ledger_entries": {"accounts": ["account_id"]},
    }
    tables, specs = _load_related_tables(workspace, foreign_keys)
    backup.export_database(
        spark, tables, specs, output_path, ["ledger_entries"], related_tables=True
    )

    def read_export(table_name: str, *fields: str) -> DataFrame:
        df = FilePattern(output_path, f"{table_name}-*.avro").scan(
            avro_reader(spark), F.col("_metadata.file_name")
        )
        output_columns = [
            "table_name",
            "row_id",
            "ref_id",
            "label",
            "amount",
            "changed_at",
            "file_name",
        ]
        return df.select(F.lit(table_name), *fields, "file_name").toDF(*output_columns)

    exported_df = union_inputs(
        read_export(
            "accounts", "account_id", "parent_id", "holder", "balance", "updated_at"
        ),
        read_export(
            "ledger_entries", "entry_id", "account_id", "memo", "amount", "modified_at"
        ),
    )
    verification_df = backup.verify_backups(
        spark, f"{output_path}/*{backup.MANIFEST_SUFFIX}"
    ).select(
        F.col("name").alias("file_name"), (F.col("status") == "ok").alias("checksum_ok")
    )
    return exported_df.join(broadcast_if_small(verification_df), "file_name").select(
        *exported_df.columns, "checksum_ok"
    )


def _depot_specs() -> list[TableSpec]:
    return [
        TableSpec("depots", load_schema(DEPOTS), ["depot_id"]),
        TableSpec("bins", load_schema(BINS), ["bin_id"], {"depots": ["depot_id"]}),
    ]


def _restore_depots(workspace: Workspace) -> DataFrame:
    backup_glob = f"{workspace.stored_files('backup')}/backup/*"
    return backup.import_database(
        workspace.spark, backup_glob, workspace.dataset(), _depot_specs()
    )


def refused_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a test restore and return each rejected backup with its first failure reason."""
    rejected_df = _restore_depots(Workspace(spark, data_dir))
    return rejected_df.select(F.col("backup").alias("backup_set"), "reason")


def database_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the valid backups of the depots and bins tables and return the restored rows."""
    workspace = Workspace(spark, data_dir)
    _restore_depots(workspace)
    restored_dfs = [
        workspace.table(spec.name)
        .read(spark)
        .select(
            F.lit(spec.name).alias("table_name"), F.col(*spec.keys).alias("row_id"), "*"
        )
        for spec in _depot_specs()
    ]
    return union_inputs(*restored_dfs).drop("bin_id")


def backup_restore_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four related tables, restore them using only the backup, and compare every row."""
    workspace = Workspace(spark, data_dir)
    foreign_keys = {
        "region": {},
        "nation": {"region": ["n_regionkey"]},
        "customer": {"nation": ["c_nationkey"]},
        "orders": {"customer": ["o_custkey"]},
    }
    label_columns = {
        "region": "r_name",
        "nation": "n_name",
        "customer": "c_name",
        "orders": "o_orderpriority",
    }
    tables, specs = _load_related_tables(workspace, foreign_keys)
    backup.export_database(spark, tables, specs, workspace.path("backup"))
    backup.import_database(spark, workspace.path("backup"), workspace.dataset())
    comparison_dfs = [
        compare_tables(
            tables[spec.name], workspace.table(spec.name).read(spark), spec.keys
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.col(*spec.keys).cast("long").alias("row_id"),
            F.col("right")[label_columns[spec.name]].alias("label"),
            (F.col("finding") == "equal").alias("matches"),
        )
        for spec in specs
    ]
    return union_inputs(*comparison_dfs)


def csv_manifest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from the CSV import files and return all accounts."""
    workspace = Workspace(spark, data_dir)
    accounts_df = workspace.input("accounts")
    table = workspace.table("accounts", accounts_df)
    manifest_entry = {
        "table_name": "accounts",
        "file_patterns": [workspace.text_files("import")],
        "columns": [
            {"column_name": name, "type_name": dtype}
            for name, dtype in IMPORT_COLUMNS.items()
        ],
    }
    manifest_path = storage.write_json(
        workspace.path("import.json"), {"tables": [manifest_entry]}
    )
    spec = TableSpec("accounts", accounts_df.schema, ["account_id"])
    import_csv_manifest(
        spark, manifest_path, workspace.dataset(), [spec], workspace.path("quarantine")
    )
    return (
        table.read(spark)
        .select(*IMPORT_COLUMNS, F.hex("avatar").alias("avatar_hex"))
        .drop("avatar")
    )


# Equivalent DuckDB queries, used by the tests to verify the plans' results.

BUILD_FILE_MANIFEST_SQL = """
SELECT split_part(file_path, '/', 1) AS folder, substr(file_path, length(folder) + 2) AS file_name,
    row_number() OVER (PARTITION BY folder ORDER BY file_path) - 1 AS entry_no,
    base64(unhex(md5(content))) AS md5
FROM stored_files WHERE folder IN ('plain', 'packed')
"""

BACKUP_RESTORE_ROUND_TRIP_SQL = """
SELECT 'region' AS table_name, r_regionkey::BIGINT AS row_id, r_name AS label, true AS matches
FROM region
UNION ALL SELECT 'nation', n_nationkey, n_name, true FROM nation
UNION ALL SELECT 'customer', c_custkey, c_name, true FROM customer
UNION ALL SELECT 'orders', o_orderkey, o_orderpriority, true FROM orders
"""
