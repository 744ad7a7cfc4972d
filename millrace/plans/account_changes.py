"""CDC plans for the accounts table and its typed changelog: compaction, merges and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.columns import is_true
from millrace.jobs import audits, replication, search, transactional
from millrace.operators import changes, merges
from millrace.operators.merges import ChangeOrder
from millrace.plans.workspace import Workspace
from millrace.sinks.bulk_index import BulkFileTarget, read_bulk_index
from millrace.sinks.files import write_avro
from millrace.sources.formats import read_avro
from millrace.streaming.dead_letter_queue import DeadLetterQueue

TODAY = date(2024, 3, 1)

ACCOUNT_ORDER = ChangeOrder(
    keys=["account_id"],
    sequence=["source_second", "log_file", "log_position"],
    deleted="deleted",
    tie_break=["change_uuid"],
)


def _record(name: str, **fields: object) -> dict:
    nullable_fields = [
        {"name": field, "type": ["null", dtype]} for field, dtype in fields.items()
    ]
    return {"type": "record", "name": name, "fields": nullable_fields}


_TIMESTAMP = {"type": "long", "logicalType": "timestamp-micros"}

ACCOUNT_CHANGE_SCHEMA = _record(
    "AccountChange",
    change_uuid="string",
    account_id="long",
    source_time=_TIMESTAMP,
    read_time=_TIMESTAMP,
    read_method="string",
    log_file="string",
    log_position="long",
    change_type="string",
    is_deleted="boolean",
    payload=_record(
        "Account",
        holder="string",
        balance={
            "type": "bytes",
            "logicalType": "decimal",
            "precision": 18,
            "scale": 2,
        },
        opened_on={"type": "int", "logicalType": "date"},
        seen_at=_TIMESTAMP,
        call_micros={"type": "long", "logicalType": "time-micros"},
        signed_at=_record("timestampTz", micros="long", offset_millis="int"),
    ),
)


def _flatten_changes(account_changes: DataFrame) -> DataFrame:
    return account_changes.select(
        "change_uuid",
        "account_id",
        F.unix_seconds("source_time").alias("source_second"),
        "log_file",
        "log_position",
        is_true(F.col("is_deleted")).alias("deleted"),
        "payload.holder",
        "payload.balance",
        "payload.opened_on",
        "read_time",
        F.to_date("read_time").alias("read_day"),
    )


def _snapshot(workspace: Workspace, *fields: str) -> DataFrame:
    version = F.unix_seconds("updated_at").alias("source_second")
    return workspace.input("accounts").select("account_id", *fields, version)


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to the latest change per account, keeping deletes as tombstones."""
    latest_df = ACCOUNT_ORDER.winners(
        _flatten_changes(Workspace(spark, data_dir).input("account_changes"))
    )
    return latest_df.select(
        "account_id", "change_uuid", "source_second", "deleted", "holder", "balance"
    )


def changelog_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes retained for a merge on 1 March 2024, with one day of retention."""
    changelog_df = _flatten_changes(Workspace(spark, data_dir).input("account_changes"))
    retained_df = merges.apply_changelog_retention(
        changelog_df, F.col("read_day"), F.col("deleted"), TODAY
    )
    partition_day = F.coalesce("read_day", F.lit(TODAY)).alias("partition_day")
    return retained_df.select("change_uuid", "account_id", partition_day, "deleted")


def merge_into_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the retained changelog into an accounts replica and tag rows with the merge action."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table("accounts", _snapshot(workspace, "holder", "balance"))
    changelog_df = _flatten_changes(workspace.input("account_changes")).drop(
        "opened_on", "read_time"
    )
    replication.merge_retained_log(
        spark,
        replica,
        changelog_df,
        ACCOUNT_ORDER,
        "read_day",
        TODAY,
        action_column="origin",
    )
    return replica.read(spark).withColumnRenamed("source_second", "version_second")


def follow_snapshot_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a replica from an accounts snapshot, then apply the change stream to it."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table("accounts")
    run = workspace.run()
    snapshot_df = _snapshot(workspace, "holder", "balance", "opened_on")
    stream_df = _flatten_changes(workspace.input_stream("account_changes", run))
    replication.follow_snapshot_with_changes(
        spark,
        snapshot_df,
        stream_df,
        ACCOUNT_ORDER,
        replica,
        replica.sibling("_log"),
        run,
    )
    return (
        replica.read(spark)
        .select(snapshot_df.columns)
        .withColumnRenamed("source_second", "version_second")
    )


def drop_stale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only changes that are newer than every previously read change for the same account."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.table("fresh_changes")
    run = workspace.run()
    output_columns = ["change_uuid", "account_id", *ACCOUNT_ORDER.sequence]
    stream_df = _flatten_changes(workspace.input_stream("account_changes", run)).select(
        *output_columns, "read_time"
    )
    read_time_is_null = F.col("read_time").isNull()
    arrival_order = [read_time_is_null, "read_time", "change_uuid"]
    uuid_prefix = F.when(read_time_is_null, F.substring("change_uuid", 1, 4))
    arrival_bucket = F.struct(
        read_time_is_null, F.unix_seconds("read_time"), uuid_prefix
    )
    transactional.drop_stale_changes(
        stream_df,
        ["account_id"],
        ACCOUNT_ORDER.sequence,
        arrival_order,
        sink,
        run,
        arrival_bucket,
    )
    return sink.read(spark).select(output_columns)


def merge_live_and_replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica from live changes and changes replayed from the dead-letter queue."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table("accounts")
    dlq = DeadLetterQueue(storage.join(workspace.text_files("dlq/retry"), "dlq"))
    column_mapping = {
        "source_second": "_metadata_timestamp",
        "log_file": "_metadata_log_file",
        "log_position": "_metadata_log_position",
        "deleted": "_metadata_deleted",
    }
    live_df = _flatten_changes(workspace.input("account_changes")).select(
        "account_id", "holder", *column_mapping
    )
    *sequence_columns, deleted_column = column_mapping.values()
    change_order = ChangeOrder(
        ["account_id"], sequence_columns, deleted_column, tie_break=["holder"]
    )
    replication.merge_live_and_replayed(
        spark, live_df.withColumnsRenamed(column_mapping), dlq, change_order, replica
    )
    return replica.read(spark).select(
        "account_id",
        "holder",
        F.col(sequence_columns[0]).alias("source_second"),
        "origin",
    )


def replica_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that differ between the table and the state derived from its changelog."""
    workspace = Workspace(spark, data_dir)
    changelog_df = _flatten_changes(workspace.input("account_changes"))
    fields = ["balance", "holder", "opened_on"]
    return audits.audit_replica(
        spark, workspace.input_path("accounts"), changelog_df, ACCOUNT_ORDER, fields
    )


def changes_to_search_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one partial update or delete per account to bulk index files and return the actions."""
    workspace = Workspace(spark, data_dir)
    target = BulkFileTarget(workspace.path("bulk"))
    changelog_df = _flatten_changes(workspace.input("account_changes"))
    search.changes_to_search_actions(
        spark, changelog_df, ACCOUNT_ORDER, ["holder", "balance"], "Accounts", target
    )
    parsed_update = F.from_json(
        "document",
        "doc_as_upsert boolean, doc struct<holder string, balance decimal(18,2)>",
    )
    actions_df = read_bulk_index(spark, target).withColumn("update", parsed_update)
    return actions_df.select(
        "doc_id",
        "index_name",
        "action",
        "update.doc_as_upsert",
        "update.doc.*",
        "batch_id",
    )


def normalize_change_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read change events from Avro files and convert their logical types to standard strings."""
    workspace = Workspace(spark, data_dir)
    write_avro(
        workspace.input("account_changes"),
        workspace.path("changes"),
        schema=ACCOUNT_CHANGE_SCHEMA,
    )
    envelopes_df = read_avro(
        spark, workspace.path("changes"), ACCOUNT_CHANGE_SCHEMA
    ).select(
        "account_id",
        F.col("change_uuid").alias("uuid"),
        F.col("source_time").alias("source_timestamp"),
        F.col("read_time").alias("read_timestamp"),
        "read_method",
        F.struct("log_file", "log_position", "change_type", "is_deleted").alias(
            "source_metadata"
        ),
        "payload",
    )
    return changes.normalize_change_avro(envelopes_df).select(
        F.col("_metadata_uuid").alias("change_uuid"),
        "account_id",
        F.col("_metadata_timestamp").alias("source_second"),
        F.col("_metadata_read_timestamp").alias("read_second"),
        F.col("_metadata_source_type").alias("source_type"),
        F.col("_metadata_deleted").alias("deleted"),
        *[
            f"payload.{name}"
            for name in ("balance", "opened_on", "seen_at", "signed_at")
        ],
        F.col("payload.call_micros").alias("call_time"),
    )


def merge_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the accounts by merging in the changelog, which takes precedence over the table."""
    workspace = Workspace(spark, data_dir)
    accounts_df = workspace.input("accounts").select(
        "account_id", "holder", "balance", "opened_on"
    )
    return merges.merge_changelog(
        accounts_df, _flatten_changes(workspace.input("account_changes")), ACCOUNT_ORDER
    )


# Equivalent DuckDB queries, used by the tests to verify the plans' results.

_CHANGES_SQL = """
SELECT *, payload.*, is_deleted IS TRUE AS deleted,
    epoch(date_trunc('second', source_time))::BIGINT AS source_second,
    coalesce(read_time::DATE, DATE '2024-03-01') AS partition_day
FROM account_changes
"""

_IS_RETAINED_SQL = "partition_day >= DATE '2024-02-29' - deleted::INT"

_IS_WINNER_SQL = """
1 = row_number() OVER (
    PARTITION BY account_id
    ORDER BY source_second DESC, log_file DESC NULLS LAST, log_position DESC NULLS LAST,
        deleted, change_uuid DESC)
"""

LATEST_CHANGE_PER_KEY_SQL = f"""
SELECT account_id, change_uuid, source_second, deleted, holder, balance
FROM ({_CHANGES_SQL}) QUALIFY {_IS_WINNER_SQL}
"""

CHANGELOG_RETENTION_SQL = f"""
SELECT change_uuid, account_id, partition_day, deleted
FROM ({_CHANGES_SQL}) WHERE {_IS_RETAINED_SQL}
"""

MERGE_INTO_REPLICA_SQL = f"""
WITH winners AS (FROM ({_CHANGES_SQL}) WHERE {_IS_RETAINED_SQL} QUALIFY {_IS_WINNER_SQL}),
replica AS (SELECT *, epoch(date_trunc('second', updated_at))::BIGINT AS version FROM accounts),
applied AS (
    SELECT winners.*, if(version IS NULL, 'inserted', 'replaced') AS origin
    FROM winners LEFT JOIN replica USING (account_id)
    WHERE version IS NULL OR version <= source_second)
SELECT account_id, holder, balance, version AS version_second, 'kept' AS origin
FROM replica ANTI JOIN applied USING (account_id)
UNION ALL
SELECT account_id, holder, balance, source_second, origin FROM applied WHERE NOT deleted
"""

FOLLOW_SNAPSHOT_WITH_CHANGES_SQL = f"""
WITH winners AS (FROM ({_CHANGES_SQL}) QUALIFY {_IS_WINNER_SQL}),
replica AS (SELECT *, epoch(date_trunc('second', updated_at))::BIGINT AS version FROM accounts),
applied AS (
    SELECT winners.* FROM winners LEFT JOIN replica USING (account_id)
    WHERE version IS NULL OR version <= source_second)
SELECT account_id, holder, balance, opened_on, version AS version_second
FROM replica ANTI JOIN applied USING (account_id)
UNION ALL
SELECT account_id, holder, balance, opened_on, source_second FROM applied WHERE NOT deleted
"""

DROP_STALE_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (
        ORDER BY source_second, log_file NULLS FIRST, log_position NULLS FIRST) AS place
    FROM ({_CHANGES_SQL}))
SELECT change_uuid, account_id, source_second, log_file, log_position FROM ranked
QUALIFY place > coalesce(max(place) OVER (
    PARTITION BY account_id ORDER BY read_time NULLS LAST, change_uuid
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
"""

REPLICA_DRIFT_AUDIT_SQL = f"""
WITH state AS (FROM ({_CHANGES_SQL}) QUALIFY {_IS_WINNER_SQL} AND NOT deleted)
SELECT account_id, 'only_in_table' AS finding, []::VARCHAR[] AS differing_columns
FROM accounts ANTI JOIN state USING (account_id)
UNION ALL
SELECT account_id, 'only_in_changes', [] FROM state ANTI JOIN accounts USING (account_id)
UNION ALL
SELECT account_id, 'differs',
    if(a.balance IS DISTINCT FROM b.balance, ['balance'], [])
    || if(a.holder IS DISTINCT FROM b.holder, ['holder'], [])
    || if(a.opened_on IS DISTINCT FROM b.opened_on, ['opened_on'], []) AS unequal
FROM accounts a JOIN state b USING (account_id) WHERE len(unequal) > 0
"""

MERGE_CHANGELOG_SQL = f"""
SELECT account_id, holder, balance, opened_on
FROM accounts ANTI JOIN account_changes USING (account_id)
UNION ALL
SELECT account_id, holder, balance, opened_on
FROM ({_CHANGES_SQL}) QUALIFY {_IS_WINNER_SQL} AND NOT deleted
"""
