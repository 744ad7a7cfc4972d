"""Resolve load order and enforce referential integrity between parent and child rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import any_of, column, columns
from millrace.operators.failures import fail_when
from millrace.operators.frames import union_inputs
from millrace.operators.mutations import DELETED

MISSING_PARENT = "missing_parent"
REMAINING_CHILDREN = "remaining_children"

_ATTEMPTS_PER_CHECKPOINT = 3


def compute_retry_counts(
    rows: DataFrame, key_col: str, parent_col: str, stored: DataFrame, max_retries: int
) -> DataFrame:
    """Add ``retry_count``: the attempt on which a row's parent is resolved, or null if never.

    Attempt 0 loads rows that have no parent, reference themselves, or have a parent in ``stored``.
    Each retry loads the children of the previous attempt's rows, so it joins against only those
    rows' keys. If ``max_retries`` is 0, retries continue until no more rows load.
    """
    edges_df = rows.select(
        column(key_col).alias("id"), column(parent_col).alias("parent")
    )
    is_root = F.col("parent").isNull() | (F.col("parent") == F.col("id"))
    pending_df = edges_df.where(~is_root)
    stored_ids_df = stored.select(column(key_col).alias("parent"))

    frontier_df = union_inputs(
        edges_df.where(is_root), pending_df.join(stored_ids_df, "parent", "left_semi")
    )
    pending_df = pending_df.join(stored_ids_df, "parent", "left_anti")
    attempt_dfs = [frontier_df]
    for attempt in range(1, max_retries + 1) if max_retries else count(1):
        frontier_df = pending_df.join(
            frontier_df.select(F.col("id").alias("parent")), "parent", "left_semi"
        )
        if attempt % _ATTEMPTS_PER_CHECKPOINT == 0:
            frontier_df = frontier_df.checkpoint()
            if frontier_df.isEmpty():
                break
        attempt_dfs.append(frontier_df)
    retry_count_dfs = [
        attempt_df.select(
            F.col("id").alias(key_col), F.lit(attempt).alias("retry_count")
        )
        for attempt, attempt_df in enumerate(attempt_dfs)
    ]
    return rows.join(union_inputs(*retry_count_dfs), key_col, "left")


def require_parents(
    changes: DataFrame,
    foreign_keys: Sequence[str],
    parents: DataFrame,
    parent_keys: Sequence[str],
    self_referencing: bool = False,
) -> DataFrame:
    """Mark each ``mutation`` as failed if its ``foreign_keys`` have no match in ``parents``.

    If the table is ``self_referencing``, a row may be its own parent.
    """
    mutation_schema = changes.schema["mutation"].dataType

    def get_field_value(name: str) -> Column:
        is_wrapped = mutation_schema[name].dataType.typeName() == "struct"
        return (
            F.col("mutation")[name]["value"] if is_wrapped else F.col("mutation")[name]
        )

    fk_values = [get_field_value(name) for name in foreign_keys]
    parent_keys_df = parents.select(
        F.struct(*map(column, parent_keys)).alias("_parent")
    )
    join_condition = [
        value == F.col("_parent")[key]
        for value, key in zip(fk_values, parent_keys, strict=True)
    ]
    needs_parent = (
        ~any_of(value.isNull() for value in fk_values) & ~F.col("mutation")[DELETED]
    )
    if self_referencing:
        pk_values = [F.col("mutation")[key] for key in parent_keys]
        needs_parent &= any_of(
            fk != pk for fk, pk in zip(fk_values, pk_values, strict=True)
        )
    is_orphan = needs_parent & F.col("_parent").isNull()
    reason = F.when(is_orphan, f"no parent row for {', '.join(foreign_keys)}")
    return fail_when(
        changes.join(parent_keys_df, join_condition, "left"), MISSING_PARENT, reason
    ).drop("_parent")


def require_no_children(
    changes: DataFrame,
    keys: Sequence[str],
    children: DataFrame,
    foreign_keys: Sequence[str],
) -> DataFrame:
    """Mark each delete ``mutation`` as failed if a child's ``foreign_keys`` reference its key."""
    referenced_keys_df = (
        children.select(columns(foreign_keys))
        .distinct()
        .select(F.struct("*").alias("_child"))
    )
    join_condition = [
        F.col("mutation")[key] == F.col("_child")[foreign_key]
        for key, foreign_key in zip(keys, foreign_keys, strict=True)
    ]
    reason = F.when(
        F.col("mutation")[DELETED] & F.col("_child").isNotNull(),
        "rows refer to this one",
    )
    joined_df = changes.join(referenced_keys_df, join_condition, "left")
    return fail_when(joined_df, REMAINING_CHILDREN, reason).drop("_child")
