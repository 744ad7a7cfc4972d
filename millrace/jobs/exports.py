"""Copy and compact tables, and export them to files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.functions.columns import column
from millrace.operators.features import rows_to_features, split_dataset
from millrace.operators.frames import ensure_scan_parallelism, local_frame
from millrace.operators.rows import project_fields
from millrace.sinks.files import export_csv, write_parquet
from millrace.sinks.tables import Dispositions, write_table
from millrace.sinks.tfrecord import write_tfrecord
from millrace.sources.tables import Source, read_partitions, read_table
from millrace.tables import Table


def copy_table(
    spark: SparkSession,
    source: Source,
    target: Table,
    fields: Sequence[str] = (),
    where: Column | str | None = None,
    partition_by_day_of: str | None = None,
    dispositions: Dispositions = Dispositions(),
) -> None:
    """Copy a table, reading only the selected columns and partitions."""
    df = project_fields(read_partitions(spark, source, where), fields)
    write_table(df, target, dispositions, partition_by_day_of)


def table_to_parquet(
    spark: SparkSession,
    source: Source,
    output: str,
    fields: Sequence[str] = (),
    shards: int | None = None,
) -> None:
    """Export columns as Parquet files, preserving the table's data types."""
    write_parquet(project_fields(read_table(spark, source), fields), output, shards)


def table_to_csv(
    spark: SparkSession,
    source: Source,
    output: str,
    fields: Sequence[str] = (),
    shards: int | None = None,
) -> None:
    """Export columns as CSV with a sidecar schema file, distinguishing nulls from empty strings."""
    export_csv(project_fields(read_table(spark, source), fields), output, shards)


def table_to_tfrecords(
    spark: SparkSession,
    source: Source,
    key_column: str,
    output: str,
    train: float = 1,
    test: float = 0,
    val: float = 0,
    seed: int = 100,
    suffix: str = ".tfrecord",
) -> None:
    """Export rows as TFRecords, split into ``train/``, ``test/`` and ``val/`` by key hash."""
    df = ensure_scan_parallelism(read_table(spark, source))
    split = split_dataset(
        column(key_column), {"train": train, "test": test, "val": val}, seed
    )
    write_tfrecord(
        df.select(split.alias("split"), rows_to_features(df.schema).alias("features")),
        output,
        suffix,
    )


def compact_table(spark: SparkSession, table: Table) -> DataFrame:
    """Compact a table's small loads into one and return its obsolete directories."""
    table.compact(spark)
    return local_frame(
        spark, [(folder,) for folder in table.obsolete_folders()], "folder string"
    )
