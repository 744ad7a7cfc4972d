"""DataFrame utilities for caching, materialisation, broadcasting and partitioning."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace import storage
from millrace.functions.columns import columns
from millrace.session import intermediate_location

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_DISTINCT_VALUES = 200_000

_MAX_FILTER_PASSES = 8
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MIN_PARTITION_BYTES = 1 << 20
_MAX_PARTITION_BYTES = 32 << 20


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or names, that is read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_inputs(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def evaluate_once(frame: DataFrame, **values: Column) -> DataFrame:
    """Add or replace expensive columns, such as parsed JSON, so each is evaluated only once.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. It cannot do so through a generator, so the values go through a single-row generator.
    """
    other_columns = columns(name for name in frame.columns if name not in values)
    return frame.withColumns(values).select(
        *other_columns, F.inline(F.array(F.struct(*columns(values))))
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached copy of a DataFrame for reuse across actions. Lost blocks are recomputed."""
    # Identical plans share a cache entry, so one job could unpersist it while a concurrent job is
    # still using it. This no-op filter makes the plan unique.
    cached_frame = frame.where(F.lit(storage.unique_name()).isNotNull()).persist()
    try:
        yield cached_frame
    finally:
        cached_frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to Parquet. Unlike a checkpoint, it is scoped to its micro-batch."""
    location = intermediate_location(frame.sparkSession)
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def split_by(
    frame: DataFrame, column_name: str, values: Collection[str]
) -> dict[str, DataFrame]:
    """Return one DataFrame per value of a string column, using a bounded number of scans."""
    if len(values) <= _MAX_FILTER_PASSES:
        return {value: frame.where(F.col(column_name) == value) for value in values}
    location = intermediate_location(frame.sparkSession)
    partitioned = frame.withColumn("_part", F.sha2(column_name, 256)).hint(
        "rebalance", "_part"
    )
    partitioned.write.parquet(location, partitionBy="_part")
    reader = frame.sparkSession.read.schema(frame.schema)
    partition_dirs = {
        value: f"_part={hashlib.sha256(value.encode()).hexdigest()}" for value in values
    }
    return {
        value: reader.parquet(storage.join(location, partition_dirs[value]))
        for value in values
    }


def try_broadcast(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect a narrow lookup table and return a copy with a broadcast hint, or None if too large."""
    arrow_table = lookup.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return None
    if arrow_table.num_rows == 0:
        return empty_frame(lookup.sparkSession, lookup.schema)
    return F.broadcast(lookup.sparkSession.createDataFrame(arrow_table, lookup.schema))


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a small lookup via ``try_broadcast``, or return it unchanged for a shuffle join."""
    broadcast_lookup = try_broadcast(lookup, max_rows)
    return lookup if broadcast_lookup is None else broadcast_lookup


def collect_distinct_values(frame: DataFrame, *column_names: str) -> list[Row]:
    """Collect the distinct values that a job iterates over, such as tables, columns or dates."""
    values = (
        frame.select(*columns(column_names)).distinct().take(MAX_DISTINCT_VALUES + 1)
    )
    if len(values) > MAX_DISTINCT_VALUES:
        raise ValueError(
            f"there are over {MAX_DISTINCT_VALUES} different values of {', '.join(column_names)}"
        )
    return values


def for_each_partition(
    frame: DataFrame, consume: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Like ``foreachPartition``, but pass the rows as Arrow record batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        consume(batches)
        return iter(())

    frame.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def target_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, clamped to 1-4 tasks per core to balance the load."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores), 4 * cores
    )


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process, such as file names, across all cores."""
    return frame.repartition(target_partition_count(frame.sparkSession), *columns(keys))


def repartition_by_size(frame: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition ``total_bytes`` of data across the cores into partitions of bounded size.

    Spark splits scans by compressed size, so a task can hold far more data after decompression.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // _MAX_PARTITION_BYTES + 1,
        min(cores, total_bytes // _MIN_PARTITION_BYTES),
    )
    return frame.repartition(num_partitions) if num_partitions > 1 else frame


def ensure_scan_parallelism(frame: DataFrame, location: str | None = None) -> DataFrame:
    """Repartition a scan with too few row groups to use all cores, before expensive per-row work.

    Large and very small inputs are not shuffled. Streaming DataFrames require ``location``.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    locations = [location] if location else map(unquote, frame.inputFiles())
    file_sizes = list(
        islice(chain.from_iterable(map(storage.file_sizes, locations)), cores)
    )
    num_row_groups = sum(size // _ROW_GROUP_BYTES + 1 for size in file_sizes)
    num_partitions = min(cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    return (
        frame.repartition(num_partitions)
        if num_partitions >= 2 * num_row_groups > 0
        else frame
    )
