"""Merge change records into the current state of a table.

The three merge strategies differ in how they resolve conflicts:

* ``merge_replica`` compares only the first sequence column with the stored row and keeps no
  tombstones.
* ``merge_with_tombstones`` compares the full ordering and keeps tombstones, so the result is
  independent of arrival order.
* ``merge_changelog`` always gives the changelog precedence over the stored row.

All three replace whole rows. For partial updates see ``mutations``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, columns, is_true
from millrace.operators.frames import union_inputs
from millrace.operators.ordering import latest_per_key


@dataclass(frozen=True)
class ChangeOrder:
    """Ordering used to select the latest change for each key.

    The change with the highest ``sequence`` values is selected, with nulls sorting lowest. Ties
    are broken by preferring non-deletes, then the highest ``tie_break`` values.
    """

    keys: Sequence[str]
    sequence: Sequence[str]
    deleted: str | None = None
    tie_break: Sequence[str] = ()

    def is_delete(self) -> Column:
        return is_true(column(self.deleted)) if self.deleted else F.lit(False)

    def winners(self, changes: DataFrame) -> DataFrame:
        sort_key = F.struct(
            *columns(self.sequence), ~self.is_delete(), *columns(self.tie_break)
        )
        return latest_per_key(changes, self.keys, sort_key)


def outer_join_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` into ``old`` and ``new`` structs, null on an unmatched side."""
    left_df = old.select(F.struct("*").alias("old"))
    right_df = new.select(F.struct("*").alias("new"))
    join_condition = [F.col("old")[key].eqNullSafe(F.col("new")[key]) for key in keys]
    return left_df.join(right_df, join_condition, "full")


def _select_merge_side(
    joined_df: DataFrame, use_new: Column, action_column: str | None
) -> DataFrame:
    """Flatten each row's ``new`` or ``old`` struct, using the column names of ``old``."""
    old, new = F.col("old"), F.col("new")
    column_names = joined_df.schema["old"].dataType.names
    action = F.when(old.isNull(), "inserted").otherwise("replaced")
    return joined_df.select(
        [
            F.when(use_new, action if name == action_column else new[name])
            .otherwise(old[name])
            .alias(name)
            for name in column_names
        ]
    )


def _with_action(stored: DataFrame, action_column: str | None) -> DataFrame:
    if action_column is None or action_column in stored.columns:
        return stored
    return stored.withColumn(action_column, F.lit("kept"))


def upsert(
    stored: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    action_column: str | None = None,
) -> DataFrame:
    """Upsert ``rows``, which must have unique keys, fully replacing any matching stored rows.

    ``action_column`` records the last action applied to each row: 'inserted', 'replaced', or 'kept'
    if no merge has modified it.
    """
    stored = _with_action(stored, action_column)
    if set(stored.columns) != set(rows.columns):
        stored, rows = union_inputs(stored, rows.limit(0)), union_inputs(
            rows, stored.limit(0)
        )
    return _select_merge_side(
        outer_join_by_key(stored, rows, keys), F.col("new").isNotNull(), action_column
    )


def merge_replica(
    replica: DataFrame,
    changelog: DataFrame,
    order: ChangeOrder,
    action_column: str | None = None,
) -> DataFrame:
    """Apply the latest change per key as a delete or upsert, unless the replica row is newer.

    Only the first sequence column is compared with the replica, and the change is applied on a tie.
    The replica keeps no tombstones, so ``changelog`` must contain all retained changes.
    """
    latest_df = order.winners(changelog).withColumn("_is_delete", order.is_delete())
    joined_df = outer_join_by_key(
        _with_action(replica, action_column), latest_df, order.keys
    )
    old = F.col("old")
    new = F.col("new")
    seq_col = order.sequence[0]
    should_apply = new.isNotNull() & (
        old[seq_col].isNull() | is_true(old[seq_col] <= new[seq_col])
    )
    return _select_merge_side(
        joined_df.where(~(should_apply & new["_is_delete"])),
        should_apply,
        action_column,
    )


def merge_with_tombstones(
    stored: DataFrame, changes: DataFrame, order: ChangeOrder
) -> DataFrame:
    """Return the latest record per key across both inputs, keeping deletes as tombstones."""
    return order.winners(union_inputs(stored, changes))


def merge_changelog(
    replica: DataFrame, changelog: DataFrame, order: ChangeOrder
) -> DataFrame:
    """Apply the latest change per key as a delete or upsert, even if the replica row is newer."""
    latest_df = order.winners(changelog)
    upserts_df = latest_df.where(~order.is_delete()).select(columns(replica.columns))
    return delete_by_key(replica, latest_df, order.keys).unionByName(upserts_df)


def delete_by_key(
    table: DataFrame, selected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return table.join(selected, list(keys), "left_anti").select(columns(table.columns))


def apply_changelog_retention(
    changelog: DataFrame,
    change_date: Column,
    is_delete: Column,
    today: date,
    days: int = 1,
) -> DataFrame:
    """Filter a changelog to the merge retention window. A null ``change_date`` counts as today.

    Deletes are retained one extra day so that they expire after the changes they supersede. The
    first filter references only the date, which enables partition pruning.
    """
    cutoff = today - timedelta(days=days)
    recent_df = changelog.where(
        change_date.isNull() | (change_date >= cutoff - timedelta(days=1))
    )
    return recent_df.where(change_date.isNull() | (change_date >= cutoff) | is_delete)


def compare_tables(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``finding``, ``differing_columns``, and ``left`` and ``right`` structs.

    The finding is 'only_left', 'only_right', 'differs' or 'equal'. Comparisons are null-safe. A
    column that is missing on one side or has mismatched types counts as different in every row.
    """
    old, new = F.col("old"), F.col("new")
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)

    def get_name_if_different(name: str) -> Column:
        if left_types.get(name) != right_types.get(name):
            return F.lit(name)
        return F.when(~old[name].eqNullSafe(new[name]), name)

    diff_cols = F.array(
        *[get_name_if_different(name) for name in sorted({*left_types, *right_types})]
    )
    is_matched = old.isNotNull() & new.isNotNull()
    comparison_df = outer_join_by_key(left, right, keys).withColumn(
        "differing_columns",
        F.when(is_matched, F.array_compact(diff_cols)).otherwise(F.array()),
    )
    finding = (
        F.when(new.isNull(), "only_left")
        .when(old.isNull(), "only_right")
        .when(F.size("differing_columns") > 0, "differs")
        .otherwise("equal")
    )
    return comparison_df.select(
        *[F.coalesce(old[key], new[key]).alias(key) for key in keys],
        finding.alias("finding"),
        "differing_columns",
        old.alias("left"),
        new.alias("right"),
    )


def diff_tables(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are missing from either table or whose rows differ."""
    comparison_df = compare_tables(left, right, keys)
    return comparison_df.where(F.col("finding") != "equal").drop("left", "right")
