"""Replicate related tables from out-of-order CDC events while preserving referential integrity.

The stream only converts changes to typed mutations and stages them in an inbox table, partitioned
by the interval in which their source file was completed. Changes are applied in cycles, one per
interval. Each cycle processes the new changes together with the previous cycle's pending retries,
parent tables first. The result therefore depends on the files and their timestamps, but not on
micro-batch boundaries.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.functions import json_text
from millrace.functions.columns import columns, floor_div, is_true
from millrace.functions.times import parse_window_seconds
from millrace.operators.changes import normalize_change_json
from millrace.operators.dead_letters import format_dlq_line
from millrace.operators.failures import fail_when, split, with_failure_column
from millrace.operators.frames import (
    cached,
    repartition_by_size,
    local_frame,
    union_inputs,
)
from millrace.operators.mutations import (
    SEQUENCE,
    apply_fresh,
    changes_to_mutations,
    source_sequence,
)
from millrace.operators.ordering import max_before
from millrace.operators.parents import require_no_children, require_parents
from millrace.operators.rows import JSON_OPTIONS
from millrace.schemas import TableSpec, sort_by_dependency
from millrace.sinks.files import write_to_folders
from millrace.sinks.tables import get_shadow_table
from millrace.sources.change_files import ChangeFileSource
from millrace.sources.patterns import escape_glob
from millrace.streaming.dead_letter_queue import DeadLetterQueue
from millrace.streaming.runs import FILE_POLL_INTERVAL, Batch, StreamRun
from millrace.tables import Dataset, Table

# A pending change. ``change`` holds the typed mutation as JSON, since schemas differ per table.
_INBOX_ENTRY_SCHEMA = (
    "table_name string, original string, change string, retry_count int"
)
_ARRIVAL_ORDER_SCHEMA = (
    "split struct<time timestamp, path string, start long>, position long"
)


def parent_child_changes_to_tables(
    spark: SparkSession,
    source: ChangeFileSource,
    source_type: str,
    specs: Sequence[TableSpec],
    target: Dataset,
    dead_letters: DeadLetterQueue,
    run: StreamRun,
    retry_interval: str = "1m",
    poll_interval: str = FILE_POLL_INTERVAL,
) -> StreamingQuery:
    """Apply changes to related tables, deferring those that would violate a foreign key.

    A change is applied only if its sequence exceeds the last one applied for its key. It is
    deferred if it writes a row whose parent is missing or deletes one that still has children, and
    fails permanently after the queue's ``max_retries``. A continuous job starts a cycle when its
    interval ends. A run-once job runs all cycles, then retries until no pending change can apply.
    """
    if any(spec.name in spec.references for spec in specs):
        raise ValueError(
            "a table that refers to itself needs recovery.load_after_parents"
        )
    interval_seconds = parse_window_seconds(retry_interval)
    sequence = source_sequence(source_type)
    processor = _InboxProcessor(
        spark, sort_by_dependency(specs), sequence, target, dead_letters, run.checkpoint
    )

    def stage_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            normalize_change_json(source.envelopes(batch_df), lowercase=True)
        ) as changes:
            entries = _build_inbox_entries(changes, specs, sequence, interval_seconds)
            dead_letters.add(
                split(entries).bad, F.col("original"), batch, permanent=True
            )
            processor.file(entries.drop("failure"), batch)

    def run_due_cycles() -> None:
        # Until the first batch completes, the inbox may lack changes older than those it holds.
        if query is not None and query.lastProgress:
            processor.advance(int(time.time()) // interval_seconds)

    query = None
    processor.finish_last()
    run.repeat(run_due_cycles)
    query = run.start(source.arrivals(spark, run), stage_batch, poll_interval)
    if run.once:
        processor.advance(None)
    return query


def _build_inbox_entries(
    changes: DataFrame,
    specs: Sequence[TableSpec],
    sequence: Column,
    interval_seconds: int,
) -> DataFrame:
    """Build a batch's inbox rows. Rejected changes get a null table name but keep their interval."""
    table = F.col("_metadata_table")
    is_valid = F.col("failure").isNull()
    file_split = F.expr(
        "named_struct('time', file_time, 'path', file_path, 'start', split_start)"
    )
    change = F.struct(
        F.col("mutation").withField(SEQUENCE, sequence).alias("mutation"),
        file_split.alias("split"),
        F.col("position.row").alias("position"),
    )
    passthrough_columns = ["file_time", "original", "failure"]
    mutation_dfs = [
        changes_to_mutations(changes.where(table == spec.name), spec).select(
            *passthrough_columns,
            F.when(is_valid, table).alias("table_name"),
            F.to_json(change, JSON_OPTIONS).alias("change"),
        )
        for spec in specs
    ]
    unmatched_df = changes.where(
        ~is_true(table.isin([spec.name for spec in specs]))
    ).select(passthrough_columns)
    return union_inputs(
        *mutation_dfs, fail_when(unmatched_df, "validate", F.lit("unknown table"))
    ).withColumns(
        {
            "interval": floor_div(F.unix_seconds("file_time"), interval_seconds),
            "retry_count": F.lit(0),
        }
    )


class _InboxProcessor:
    """Stages changes in the inbox table and applies them in cycles.

    Each cycle is recorded in a write-ahead journal and all its writes are idempotent, so rerunning
    the last cycle after a failure completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        specs: Sequence[TableSpec],
        sequence: Column,
        target: Dataset,
        queue: DeadLetterQueue,
        folder: str,
    ) -> None:
        self._spark = spark
        self._specs = specs
        self._queue = queue
        self._tables = {
            spec.name: get_shadow_table(spark, target, spec, sequence) for spec in specs
        }
        self._journal = storage.Journal(storage.join(folder, "cycles"))
        self._inbox = Table(storage.join(folder, "inbox"))
        self._inbox.create(
            StructType.fromDDL(f"{_INBOX_ENTRY_SCHEMA}, interval long"), "interval"
        )
        self._one_writer = Lock()

    def file(self, entries: DataFrame, batch: Batch) -> None:
        with self._one_writer:
            self._inbox.append(entries, batch)

    def advance(self, current_interval: int | None) -> None:
        """Run cycles for intervals before ``current_interval``, or all remaining cycles if None."""
        with self._one_writer:
            intervals = sorted(map(int, self._inbox.partition_values()))
            for interval in (
                i for i in intervals if current_interval is None or i < current_interval
            ):
                self._start(interval, current_interval)
            while self._waiting_files(last_cycle_id := self._journal.last()):
                if (
                    current_interval is not None
                    and self._journal.read(last_cycle_id)["now"] == current_interval
                ):
                    return
                previous_versions = self._versions()
                self._start(None, current_interval)
                if (
                    not self._queue.max_retries
                    and previous_versions == self._versions()
                ):
                    return

    def finish_last(self) -> None:
        cycle_id = self._journal.last()
        if cycle_id == 0:
            return
        journal_entry = self._journal.read(cycle_id)
        cycle = Batch(journal_entry["job"], cycle_id)
        inbox_version = self._inbox.version(journal_entry["inbox"])
        new_entries = self._inbox.read(self._spark, inbox_version).where(
            F.col("interval") == journal_entry["interval"]
        )
        entries = union_inputs(new_entries, self._waiting(cycle_id - 1)).dropna(
            subset="table_name"
        )
        size_bytes = F.sum(F.octet_length(F.concat_ws("", "original", "change")))
        bytes_by_table = dict(entries.groupBy("table_name").agg(size_bytes).collect())
        with cached(
            repartition_by_size(entries, sum(bytes_by_table.values()))
        ) as pending_df:
            for spec in self._specs:
                if spec.name in bytes_by_table and not self._tables[
                    spec.name
                ].version().holds(cycle):
                    self._apply(
                        spec, pending_df.where(F.col("table_name") == spec.name), cycle
                    )
        self._queue.mark_consumed(self._spark, self._waiting_files(cycle_id - 1), cycle)
        if (
            journal_entry["interval"] is not None
            and self._inbox.version().number == inbox_version.number
        ):
            self._inbox.drop_partitions([str(journal_entry["interval"])], inbox_version)

    def _start(self, interval: int | None, current_interval: int | None) -> None:
        last_cycle_id = self._journal.last()
        job_id = (
            self._journal.read(last_cycle_id)["job"]
            if last_cycle_id
            else storage.unique_name()
        )
        journal_entry = {
            "job": job_id,
            "interval": interval,
            "now": current_interval,
            "inbox": self._inbox.version().number,
        }
        self._journal.write(last_cycle_id + 1, journal_entry)
        self.finish_last()

    def _apply(self, spec: TableSpec, entries: DataFrame, cycle: Batch) -> None:
        """Apply one table's changes with the same result as processing them sequentially.

        Other tables do not change during this step, so foreign key checks are order-independent.
        Whether a change is stale depends on the earlier unblocked changes for the same key.
        """
        table = self._tables[spec.name]
        validated_df = self._checked(spec, entries).select(
            "mutation.*",
            F.when(F.col("failure").isNull(), F.col("mutation")[SEQUENCE]).alias(
                "_reached"
            ),
            F.struct("split", "position", "entry", "failure.error").alias("_try"),
        )
        existing_rows = table.candidates(validated_df)
        applied_sequences = existing_rows.select(
            *columns(spec.keys), F.col(SEQUENCE).alias("_reached")
        )
        order_by = [F.col("_try.position")]
        file_split = F.col("_try.split")
        with_running_max = max_before(
            validated_df, spec.keys, order_by, "_reached", file_split, applied_sequences
        )
        with cached(
            with_running_max.where(~is_true(F.col(SEQUENCE) <= F.col("max_before")))
        ) as fresh_df:
            is_blocked = F.col("_try.error").isNotNull()
            blocked_count, unblocked_count = fresh_df.agg(
                F.count_if(is_blocked), F.count_if(~is_blocked)
            ).first()
            if blocked_count:
                self._postpone(
                    fresh_df.where(is_blocked).select("_try.*"), cycle, spec.name
                )
            if unblocked_count:
                unblocked_df = fresh_df.where(~is_blocked)
                table.update(
                    unblocked_df,
                    lambda rows: apply_fresh(rows, unblocked_df, spec.keys),
                    cycle,
                )

    def _checked(self, spec: TableSpec, entries: DataFrame) -> DataFrame:
        """Deserialize inbox entries and mark those that would violate a foreign key as failed."""
        table_schema = self._tables[spec.name].version().schema
        value_columns = {field.name for field in spec.stored_fields} - set(spec.keys)
        mutation_fields = [
            (
                StructField(field.name, StructType().add("value", field.dataType))
                if field.name in value_columns
                else field
            )
            for field in table_schema
        ]
        change_schema = StructType.fromDDL(_ARRIVAL_ORDER_SCHEMA).add(
            "mutation", StructType(mutation_fields)
        )
        entry = F.struct(*StructType.fromDDL(_INBOX_ENTRY_SCHEMA).names).alias("entry")
        changes = with_failure_column(
            entries.select(
                entry, F.inline(F.array(F.from_json("change", change_schema)))
            )
        )
        for other_spec in self._specs:
            rows = self._tables[other_spec.name].read(self._spark)
            if foreign_key := spec.references.get(other_spec.name):
                changes = require_parents(changes, foreign_key, rows, other_spec.keys)
            if foreign_key := other_spec.references.get(spec.name):
                changes = require_no_children(changes, spec.keys, rows, foreign_key)
        return changes

    def _postpone(self, blocked_df: DataFrame, cycle: Batch, table_name: str) -> None:
        retry_count = F.col("entry.retry_count")
        max_retries = self._queue.max_retries
        line = format_dlq_line(
            json_text.compact(F.col("entry.original")),
            json_text.quote(F.col("error")),
            next_attempt=F.to_json(
                F.col("entry").withField("retry_count", retry_count + 1)
            ),
        )
        route = F.when(
            (retry_count >= max_retries) & (max_retries > 0), "severe"
        ).otherwise("retry")
        folder = F.concat_ws("/", route, F.lit(self._folder_of(cycle.number)))
        lines = blocked_df.select(line.alias("line"), folder.alias("folder"))
        write_to_folders(
            lines, self._queue.location, "text", batch=cycle.part(table_name)
        )

    def _folder_of(self, cycle_id: int) -> str:
        return f"{self._journal.read(cycle_id)['job']}/{cycle_id:010d}"

    def _waiting_files(self, cycle_id: int) -> list[str]:
        """List the retry files written by a cycle."""
        if cycle_id == 0:
            return []
        folder = self._folder_of(cycle_id)
        files = storage.list_data_files(
            storage.join(self._queue.location, "retry", folder)
        )
        return [f"{folder}/{name}" for name in files]

    def _waiting(self, cycle_id: int) -> DataFrame:
        if not self._waiting_files(cycle_id):
            return local_frame(self._spark, [], _INBOX_ENTRY_SCHEMA)
        folder = storage.join(self._queue.location, "retry", self._folder_of(cycle_id))
        lines = self._spark.read.schema(
            f"next_attempt struct<{_INBOX_ENTRY_SCHEMA}>"
        ).json(escape_glob(folder))
        return lines.select("next_attempt.*")

    def _versions(self) -> list[int]:
        return [table.version().number for table in self._tables.values()]
