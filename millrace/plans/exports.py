"""Plans that copy, export and archive tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.columns import is_true
from millrace.jobs import archiving, csv_import, exports
from millrace.operators.frames import union_inputs
from millrace.operators.rows import rows_to_json
from millrace.plans.workspace import Workspace
from millrace.schemas import load_schema
from millrace.session import run_concurrently
from millrace.sinks import files as file_sinks
from millrace.sinks.tables import Dispositions, LoadRefusedError, write_table
from millrace.sinks.tfrecord import read_tfrecord
from millrace.sources import formats
from millrace.sources.patterns import FilePattern, parent_folder
from millrace.tables import Table

_CSV_RECORD = r'\G((?:[^"\n]++|"[^"]*+")*+)\n'
_ACCOUNT_FEATURES = (
    "account_id array<long>, active array<long>, updated_at array<long>, score array<float>, "
    "holder array<binary>, opened_on array<binary>, tags array<binary>"
)


def partitioned_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the EUR and JPY partitions of the ledger into a table partitioned by booking day."""
    workspace = Workspace(spark, data_dir)
    source = workspace.table("ledger_by_currency")
    target = workspace.table("ledger_by_day")
    source.replace(workspace.input("ledger_entries"), partition_column="currency")
    exports.copy_table(
        spark,
        source,
        target,
        where="currency IN ('EUR', 'JPY')",
        partition_by_day_of="booked_at",
    )
    return (
        target.read(spark)
        .drop("modified_at")
        .withColumnRenamed("booked_at_day", "partition_day")
    )


def table_load_with_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offline devices into three tables of online devices, one per write disposition."""
    workspace = Workspace(spark, data_dir)
    devices_df = workspace.input("device_states")
    fields = ["site", "device_id", "firmware", "uptime"]
    is_online = is_true(F.col("is_online"))

    def load_devices(disposition: str) -> DataFrame:
        target = workspace.table(
            disposition, devices_df.where(is_online).select(fields)
        )
        with suppress(LoadRefusedError):
            exports.copy_table(
                spark,
                devices_df,
                target,
                fields,
                ~is_online,
                dispositions=Dispositions("never", disposition),
            )
        return target.read(spark).select(F.lit(disposition).alias("disposition"), "*")

    return union_inputs(
        *run_concurrently(
            spark,
            [
                partial(load_devices, name)
                for name in ("append", "truncate", "if_empty")
            ],
        )
    )


def table_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export six columns of the accounts table as Parquet and read them back."""
    workspace = Workspace(spark, data_dir)
    fields = ["account_id", "holder", "balance", "updated_at", "avatar", "tags"]
    exports.table_to_parquet(
        spark, workspace.input_path("accounts"), workspace.path("export"), fields
    )
    exported_df = spark.read.parquet(workspace.path("export"))
    return exported_df.withColumn("avatar", F.hex("avatar")).withColumnRenamed(
        "avatar", "avatar_hex"
    )


def table_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts as CSV and return the raw text of each record."""
    workspace = Workspace(spark, data_dir)
    fields = ["account_id", "holder", "active", "opened_on", "avatar", "tags", "notes"]
    exports.table_to_csv(
        spark, workspace.input_path("accounts"), workspace.path("export"), fields
    )
    files_df = FilePattern(workspace.path("export"), "**/*.csv").scan(
        spark.read.format("text").option("wholetext", True)
    )
    records_df = files_df.select(
        F.explode(F.regexp_extract_all("value", F.lit(_CSV_RECORD))).alias("record")
    )
    return records_df.select(
        F.regexp_extract("record", r"-?\d+", 0).cast("long").alias("account_id"),
        "record",
    )


def table_to_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts as TFRecords, split 80:10:10, and return each example with its split."""
    workspace = Workspace(spark, data_dir)
    feature_schema = load_schema(_ACCOUNT_FEATURES)
    output_path = workspace.path("examples")
    accounts_df = workspace.input("accounts").select(feature_schema.names)
    exports.table_to_tfrecords(
        spark,
        accounts_df,
        "account_id",
        output_path,
        train=0.8,
        test=0.1,
        val=0.1,
        seed=100,
    )
    first_values = {name: F.get(f"features.{name}", 0) for name in feature_schema.names}
    return read_tfrecord(spark, output_path, feature_schema).select(
        first_values["account_id"].alias("account_id"),
        F.substring_index("file_path", "/", 1).alias("split"),
        *[first_values[name].alias(name) for name in ("active", "updated_at", "score")],
        *[
            first_values[name].cast("string").alias(name)
            for name in ("holder", "opened_on")
        ],
        F.col("features.tags").cast("array<string>").alias("tags"),
    )


def _archive_ledger(
    workspace: Workspace, ledger: Table, archive: archiving.Archive
) -> DataFrame:
    write_table(
        workspace.input("ledger_entries"), ledger, partition_by_day_of="booked_at"
    )
    cutoff = datetime(2024, 2, 20, tzinfo=UTC)
    return archiving.archive_partitions(
        workspace.spark, {"ledger_entries": ledger}, archive, cutoff, purge=True
    )


def collect_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ledger's cold daily partitions and return the archive's catalog entries."""
    workspace = Workspace(spark, data_dir)
    archive = archiving.Archive(workspace.path("archive"), "avro")
    _archive_ledger(workspace, workspace.table("ledger_entries"), archive)
    return (
        archive.catalog.read(spark)
        .withColumn("folder", parent_folder(F.col("files")[0]))
        .drop("files")
    )


def archive_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and purge ledger partitions not modified since the start of 20 February 2024.

    Return a summary row for every daily partition, archived or not.
    """
    workspace = Workspace(spark, data_dir)
    ledger = workspace.table("ledger_entries")
    archive = archiving.Archive(workspace.path("archive"))
    report_df = _archive_ledger(workspace, ledger, archive)
    archived_df = workspace.written_files(
        storage.join(archive.location, "ledger_entries"),
        "parquet",
        "amount decimal(18,2)",
    )
    archived_totals_df = archived_df.groupBy(
        F.substring_index("folder", "=", -1).alias("partition_id")
    ).agg(
        F.count("*").alias("archived_rows"),
        F.sum("amount").cast("decimal(38,2)").alias("archived_amount"),
    )
    remaining_counts_df = (
        ledger.read(spark)
        .groupBy(
            archiving.daily_partition_id(F.col("booked_at_day")).alias("partition_id")
        )
        .agg(F.count("*").alias("remaining_rows"))
    )
    return (
        report_df.select("partition_id", "last_modified", "exported")
        .join(archived_totals_df, "partition_id", "left")
        .join(remaining_counts_df, "partition_id", "left")
        .fillna(0, ["archived_rows", "remaining_rows"])
    )


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log records to hourly Avro partitions and count the records per reported partition."""
    workspace = Workspace(spark, data_dir)
    lake_path = workspace.path("lake")
    partitions_df = file_sinks.write_time_partitioned(
        workspace.input("log_records"), lake_path, "append_time", "hourly", "avro"
    )
    location = F.concat(F.lit(f"{lake_path}/"), "folder").alias("location")
    counts_df = (
        workspace.written_files(lake_path, "avro", "topic string")
        .groupBy(location)
        .agg(F.count("*").alias("record_count"))
    )
    return partitions_df.join(counts_df, "location").drop("location", "file_count")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the accounts through CSV, including values with quotes, commas and line breaks."""
    workspace = Workspace(spark, data_dir)
    accounts_df = workspace.input("accounts").select(
        "account_id", "balance", "active", "opened_on", "updated_at", "holder", "notes"
    )
    exports.table_to_csv(spark, accounts_df, workspace.path("export"))
    target = workspace.table("accounts")
    csv_import.csv_files_to_table(
        spark,
        workspace.path("export/**/*.csv"),
        "PostgreSQLCsv",
        accounts_df.schema,
        target,
        header=False,
    )
    return target.read(spark).drop("file_path")


def read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nested account changes as JSON Lines and read them back with the same schema."""
    workspace = Workspace(spark, data_dir)
    changes_df = workspace.input("account_changes")
    file_sinks.write_text(rows_to_json(changes_df), workspace.path("export"))
    loaded_df = formats.read_json(spark, workspace.path("export"), changes_df.schema)
    flattened_df = loaded_df.select(
        "change_uuid", "source_time", "payload.*", "payload.signed_at.*"
    )
    return flattened_df.drop("signed_at")


# Equivalent DuckDB queries, used by the tests to verify the plans' results.

_LEDGER_DAYS_SQL = """
SELECT coalesce(strftime(booked_at::DATE, '%Y%m%d'), '__NULL__') AS partition_id,
    max(modified_at) AS last_modified, count(*) AS row_count, sum(amount) AS total,
    last_modified <= TIMESTAMPTZ '2024-02-20 00:00:00+00' AS exported
FROM ledger_entries GROUP BY partition_id
"""

PARTITIONED_TABLE_COPY_SQL = """
SELECT entry_id, account_id, booked_at, amount, currency, memo, booked_at::DATE AS partition_day
FROM ledger_entries WHERE currency IN ('EUR', 'JPY')
"""

TABLE_LOAD_WITH_DISPOSITIONS_SQL = """
SELECT
    unnest(['append']
        || if(is_online, [], ['truncate'])
        || if(is_online OR NOT EXISTS (FROM device_states WHERE is_online), ['if_empty'], []))
        AS disposition,
    site, device_id, firmware, uptime
FROM device_states
"""

TABLE_TO_PARQUET_SQL = """
SELECT account_id, holder, balance, updated_at, hex(avatar) AS avatar_hex, tags FROM accounts
"""

ARCHIVE_PARTITIONS_SQL = f"""
SELECT partition_id, last_modified, exported, if(exported, row_count, 0) AS archived_rows,
    if(exported, total, NULL) AS archived_amount,
    if(exported AND partition_id <> '__NULL__', 0, row_count) AS remaining_rows
FROM ({_LEDGER_DAYS_SQL})
"""

COLLECT_PARTITIONS_SQL = f"""
SELECT 'ledger_entries' AS table_name, partition_id, last_modified, row_count,
    'ledger_entries/booked_at=' || partition_id AS folder
FROM ({_LEDGER_DAYS_SQL}) WHERE exported
"""

WRITE_TIME_PARTITIONED_SQL = """
SELECT year(append_time)::INT AS year, month(append_time)::INT AS month,
    day(append_time)::INT AS day, hour(append_time)::INT AS hour, count(*) AS record_count
FROM log_records GROUP BY ALL
"""

READ_CSV_SQL = """
SELECT account_id, balance, active, opened_on, updated_at, holder, notes FROM accounts
"""

READ_JSON_SQL = """
SELECT change_uuid, source_time, payload.* EXCLUDE (signed_at), unnest(payload.signed_at)
FROM account_changes
"""
