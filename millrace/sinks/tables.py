"""Table sinks with write dispositions, daily partitioning and per-record table routing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from millrace.arguments import validate_choice
from millrace.functions.coercion import coerce_strict
from millrace.functions.columns import column, coalesce_strings
from millrace.operators.changes import METADATA_SCHEMA
from millrace.operators.failures import fail_when, split, with_failure_column
from millrace.operators.frames import (
    collect_distinct_values,
    empty_frame,
    split_by,
    union_inputs,
)
from millrace.operators.merges import ChangeOrder, merge_with_tombstones
from millrace.operators.mutations import DELETED, SEQUENCE
from millrace.schemas import TableSpec, evolve_schema, member_name
from millrace.session import run_concurrently
from millrace.streaming.runs import Batch
from millrace.tables import Dataset, KeyedTable, Table


class LoadRefusedError(RuntimeError):
    """Raised when the target table's state violates a disposition. The table is unchanged."""


@dataclass(frozen=True)
class Dispositions:
    """Controls whether a load may create the target table and how existing rows are handled."""

    create: Literal["if_needed", "never"] = "if_needed"
    write: Literal["append", "truncate", "if_empty"] = "append"

    def __post_init__(self) -> None:
        validate_choice("the create disposition", self.create, ["if_needed", "never"])
        validate_choice(
            "the write disposition", self.write, ["append", "truncate", "if_empty"]
        )

    def check(self, table: Table) -> None:
        if self.create == "never" and not table.exists():
            raise LoadRefusedError(f"there is no table at {table.location}")

    def prepare(self, table: Table, schema: StructType) -> None:
        """Create a stream's target table, or fail fast before the first micro-batch."""
        self.check(table)
        table.create(schema)


def day_column(time_column: str) -> str:
    """Return the name of the daily partition column derived from ``time_column``."""
    return f"{time_column}_day"


def write_table(
    rows: DataFrame,
    table: Table,
    dispositions: Dispositions = Dispositions(),
    partition_by_day_of: str | None = None,
    batch: Batch | None = None,
) -> None:
    """Write rows to a table. When streaming, the dispositions apply to the first micro-batch."""
    dispositions.check(table)
    current_version = table.version()
    partition_column = current_version.partition_column
    if partition_by_day_of:
        partition_column = day_column(partition_by_day_of)
        rows = rows.withColumn(
            partition_column, column(partition_by_day_of).cast("date")
        )
    has_prior_batch = batch is not None and batch.stream in current_version.batches
    mode = (
        "append"
        if has_prior_batch or current_version.number == 0
        else dispositions.write
    )
    if mode == "if_empty" and not table.read(rows.sparkSession).isEmpty():
        raise LoadRefusedError(f"the table at {table.location} is not empty")
    if mode == "truncate":
        table.replace(rows, batch, partition_column)
    else:
        table.append(rows, batch, partition_column)


def merge_latest_changes(
    table: Table, changes: DataFrame, order: ChangeOrder, batch: Batch | None = None
) -> None:
    """Merge changes into a replica table, creating it or evolving its schema as needed."""
    replica = table.keyed(order.keys, order.deleted)
    replica.update(
        changes, lambda existing: merge_with_tombstones(existing, changes, order), batch
    )


def get_shadow_table(
    spark: SparkSession, target: Dataset, spec: TableSpec, sequence: Column
) -> KeyedTable:
    """Get or create a table storing each row or tombstone with its latest ``sequence``."""
    sequence_type = (
        empty_frame(spark, METADATA_SCHEMA).select(sequence).schema[0].dataType
    )
    table = target.keyed(spec.name, spec.keys, DELETED)
    schema = StructType(spec.stored_fields)
    table.create(schema.add(SEQUENCE, sequence_type).add(DELETED, "boolean"))
    return table


def count_members_by_table(records: DataFrame) -> DataFrame:
    """Return the ``count`` of records containing each JSON ``member``, per ``table_name``."""
    members = records.select(
        "table_name", F.explode_outer(F.map_keys("members")).alias("member")
    )
    return members.groupBy("table_name", "member").count()


@dataclass(frozen=True)
class DynamicTableSink:
    """A sink that routes records to tables, creating them and evolving their schemas as needed.

    Each record has a ``table_name`` and JSON ``members``. Each member becomes a column with its
    type from ``known_types``, defaulting to string. ``carried`` columns pass through unchanged.
    """

    dataset: Dataset
    known_types: Mapping[str, DataType] = field(default_factory=dict)
    carried: Sequence[str] = ()
    partition_column: str | None = None

    def append(
        self,
        records: DataFrame,
        batch: Batch | None = None,
        after_write: Callable[[str, DataFrame], None] | None = None,
    ) -> DataFrame:
        """Append valid records and return those with type mismatches. Cache ``records`` first.

        Tables are written concurrently. ``after_write`` receives each table's name and new rows.
        """
        members_by_table = defaultdict(set)
        for table_name, member in collect_distinct_values(
            count_members_by_table(records), "table_name", "member"
        ):
            members_by_table[table_name] |= {member} - {None}
        load_tasks = [
            partial(
                self._load, table_df, name, members_by_table[name], batch, after_write
            )
            for name, table_df in split_by(
                records, "table_name", members_by_table
            ).items()
        ]
        results = run_concurrently(records.sparkSession, load_tasks)
        invalid_dfs = [df for df in results if df is not None]
        return union_inputs(with_failure_column(records).limit(0), *invalid_dfs)

    def _load(
        self,
        records: DataFrame,
        table_name: str,
        members: set[str],
        batch: Batch | None,
        after_write: Callable[[str, DataFrame], None] | None,
    ) -> DataFrame | None:
        table = self.dataset.table(table_name)
        existing_fields = [
            f for f in table.version().schema if f.name not in self.carried
        ]
        schema = evolve_schema(
            StructType(existing_fields), members, self.known_types, self.carried
        )
        fields = [f for f in schema if member_name(f) in members]
        type_checks = [
            _type_mismatch_error(f) for f in fields if f.dataType != StringType()
        ]
        valid_df, invalid_df = split(
            fail_when(records, "validate", coalesce_strings(type_checks))
        )
        typed_columns = [
            _cast_member(f).alias(f.name, metadata=f.metadata) for f in fields
        ]
        rows = valid_df.select(*typed_columns, *self.carried)
        table.append(rows, batch, self.partition_column, clustered=True)
        if after_write:
            after_write(table_name, rows)
        return invalid_df if type_checks else None


def _cast_member(target: StructField) -> Column:
    return coerce_strict(F.col("members")[member_name(target)], target.dataType)


def _type_mismatch_error(target: StructField) -> Column:
    cast_failed = (F.col("members")[member_name(target)] != "null") & _cast_member(
        target
    ).isNull()
    return F.when(
        cast_failed, f"{target.name} is not of type {target.dataType.simpleString()}"
    )
