"""Per-key ordering operations that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.columns import column, columns, floor_div
from millrace.operators.frames import materialize, local_frame

_BLOCK_BITS = 12
LINES_PER_BLOCK = 1 << _BLOCK_BITS


def latest_per_key(rows: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Return the row with the highest ``sort_key`` for each key. Null fields sort lowest.

    This uses an aggregation, so each task shuffles at most one row per key.
    """
    return _one_per_key(rows, keys, sort_key, F.max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    return _one_per_key(rows, keys, sort_key, F.min_by)


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(F.struct(*columns(value_cols)), F.struct(sort_key)).alias(
        "_winner"
    )
    deduplicated_df = rows.groupBy(*columns(keys)).agg(selected_row)
    return deduplicated_df.select(*columns(keys), "_winner.*").select(
        columns(rows.columns)
    )


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_col: str,
    block_id: Column | None = None,
    initial_values: DataFrame | None = None,
) -> DataFrame:
    """Add ``max_before``: the maximum of ``value_col`` over preceding rows with the same key.

    Each key's rows are split into consecutive blocks. One window runs within each block, and a
    second over the per-block maxima. ``block_id`` must be non-decreasing along ``order_by``; if
    omitted, blocks are derived from a distributed sort. ``initial_values`` supplies a value per
    key that is treated as preceding all rows. Keys must not be null.
    """
    if block_id is None:
        sort_cols = [*columns(keys), *order_by]
        sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
        with_block_df = materialize(sorted_df.withColumn("_block", block_id))
    else:
        with_block_df = rows.withColumn("_block", block_id)

    block_max_df = with_block_df.groupBy(*columns(keys), "_block").agg(
        F.max(column(value_col)).alias("_max")
    )
    if initial_values is not None:
        initial_max_df = initial_values.select(
            *columns(keys), column(value_col).alias("_max")
        )
        block_max_df = block_max_df.unionByName(
            initial_max_df, allowMissingColumns=True
        )
    preceding_max_df = block_max_df.select(
        *columns(keys),
        "_block",
        F.max("_max")
        .over(_preceding_rows_window(keys, [F.col("_block").asc_nulls_first()]))
        .alias("_carried"),
    ).where(F.col("_carried").isNotNull())

    block_running_max = F.max(column(value_col)).over(
        _preceding_rows_window([*keys, "_block"], order_by)
    )
    return (
        with_block_df.withColumn("max_before", block_running_max)
        .join(preceding_max_df, [*keys, "_block"], "left")
        .select(
            *columns(rows.columns),
            F.greatest("max_before", "_carried").alias("max_before"),
        )
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*columns(keys)).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def add_row_numbers(rows: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``row_no`` without shuffling the rows.

    Per-partition counts are collected on the driver and broadcast back as starting offsets.
    """
    id_cols = {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    indexed_df = materialize(rows.withColumns(id_cols))
    partition_stats = sorted(
        indexed_df.groupBy("_task").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(
            partition_stats, starts, strict=False
        )
    ]
    offsets_df = F.broadcast(
        local_frame(rows.sparkSession, offsets, "_task int, _shift long")
    )
    row_no = F.col("_id") + F.col("_shift")
    return indexed_df.join(offsets_df, "_task").select(
        *columns(rows.columns), row_no.alias("row_no")
    )


def concat_in_order(order_col: str, text_col: str, separator: str) -> Column:
    """Return an aggregate expression that concatenates ``text_col`` sorted by ``order_col``."""
    sorted_entries = F.sort_array(F.collect_list(F.struct(order_col, text_col)))
    return F.array_join(sorted_entries[text_col], separator)


def join_line_blocks(
    lines: DataFrame, separator: str, *aggregates: Column
) -> DataFrame:
    """Concatenate each file's lines into numbered blocks of bounded length, in parallel."""
    block_id = floor_div(F.col("line_no"), LINES_PER_BLOCK).alias("block")
    text = concat_in_order("line_no", "line", separator).alias("text")
    return lines.groupBy("file_path", block_id).agg(text, *aggregates)


def combine_json_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each file's lines with commas, ready to be wrapped as a JSON array.

    Lines are sorted and combined per block, so the final step only concatenates the blocks.
    """
    blocks_df = join_line_blocks(lines, ",", F.count("*").alias("line_count"))
    return blocks_df.groupBy("file_path").agg(
        F.sum("line_count").alias("line_count"),
        concat_in_order("block", "text", ",").alias("combined"),
    )
