"""Archive cold partitions of day-partitioned tables to files."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import storage
from millrace.arguments import validate_choice
from millrace.functions.columns import column
from millrace.operators.frames import (
    collect_distinct_values,
    local_frame,
    repartition_across_cores,
)
from millrace.operators.rows import row_json
from millrace.session import run_concurrently
from millrace.sinks.delivery import write_and_commit, parse_partition_value
from millrace.sinks.files import FORMATS, file_writer
from millrace.sinks.tables import day_column
from millrace.sources.inputs import scan_files
from millrace.sources.patterns import parent_folder
from millrace.streaming.runs import Batch
from millrace.tables import KeyedTable, Table, Version

NULL_PARTITION = "__NULL__"
UNPARTITIONED = "__UNPARTITIONED__"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_PARTITION_SCHEMA = (
    "table_name string, partition_id string, last_modified timestamp, row_count long"
)
_CATALOG_SCHEMA = f"{_PARTITION_SCHEMA}, files array<string>"


@dataclass(frozen=True)
class Archive:
    """An archive location with a ``TABLE/COLUMN=ID/`` layout and a catalog of its partitions.

    The folder's partition key would collide with the time column on read, so one is renamed: the
    column gets a ``_pkey`` suffix, or with ``rename_folders`` the partition key gets ``_pid``.
    """

    location: str
    file_format: str = "parquet"
    existing: str = "skip"
    codec: str = "snappy"
    rename_folders: bool = False
    rows_per_file: int = 5_000_000

    def __post_init__(self) -> None:
        validate_choice("the archive format", self.file_format, ["parquet", "avro"])
        validate_choice(
            "the policy for existing files",
            self.existing,
            ["skip", "overwrite", "fail"],
        )

    @property
    def catalog(self) -> KeyedTable:
        return KeyedTable(
            storage.join(self.location, "_catalog"), ["table_name", "partition_id"]
        )


class _Partition(NamedTuple):
    table_name: str
    partition_id: str
    last_modified: int | None
    row_count: int


def daily_partition_id(day: Column) -> Column:
    return F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit(NULL_PARTITION))


def archive_partitions(
    spark: SparkSession,
    tables: Mapping[str, Table],
    archive: Archive,
    cutoff: datetime | timedelta,
    modified_column: str = "modified_at",
    partition_pattern: str = ".*",
    purge: bool = False,
) -> DataFrame:
    """Export each partition last modified at or before ``cutoff``, a timestamp or an age.

    A partition is registered, and with ``purge`` dropped from its table, only after its files are
    read back and verified against the source rows. Rows without a partition date are never purged.
    Rerun the job to resume an interrupted run. Returns one row per partition.
    """
    cutoff_time = (
        datetime.now(UTC) - cutoff if isinstance(cutoff, timedelta) else cutoff
    )
    cutoff_micros = (
        cutoff_time.replace(tzinfo=cutoff_time.tzinfo or UTC) - _EPOCH
    ) // timedelta(microseconds=1)

    def is_cold(partition: _Partition) -> bool:
        is_old = (
            partition.last_modified is not None
            and partition.last_modified <= cutoff_micros
        )
        return is_old and bool(re.fullmatch(partition_pattern, partition.partition_id))

    def export_table(
        name: str,
    ) -> tuple[_SourceSnapshot, list[_Partition], set[_Partition]]:
        source = _SourceSnapshot(
            spark, name, tables[name], tables[name].version(), archive
        )
        partitions = source.partitions(modified_column)
        cold_partitions = sorted(filter(is_cold, partitions))
        source.export(cold_partitions)
        return source, partitions, source.verified(cold_partitions)

    archive.catalog.create(StructType.fromDDL(_CATALOG_SCHEMA))
    exports = run_concurrently(spark, [partial(export_table, name) for name in tables])
    report = []
    for source, partitions, archived in exports:
        source.register(archived)
        purged = source.purge(archived) if purge else set()
        report += [(*p, p in archived, p in purged) for p in partitions]
    return local_frame(
        spark, report, f"{_PARTITION_SCHEMA}, exported boolean, purged boolean"
    )


@dataclass(frozen=True)
class _SourceSnapshot:
    """A source table pinned to one version for archiving."""

    spark: SparkSession
    name: str
    table: Table
    version: Version
    archive: Archive

    @property
    def time_column(self) -> str | None:
        partition_column = self.version.partition_column
        if partition_column and not partition_column.endswith(day_column("")):
            raise ValueError(f"table {self.name} is not partitioned by day")
        return partition_column and partition_column.removesuffix(day_column(""))

    def partition_id(self) -> Column:
        if not self.time_column:
            return F.lit(UNPARTITIONED)
        return daily_partition_id(column(self.version.partition_column))

    def partitions(self, modified_column: str) -> list[_Partition]:
        df = self.table.read_version(self.spark, self.version)
        stats_df = df.groupBy(self.partition_id().alias("id")).agg(
            F.unix_micros(F.max(column(modified_column))).alias("modified"),
            F.count("*").alias("rows"),
        )
        return [
            _Partition(self.name, *row)
            for row in collect_distinct_values(stats_df, *stats_df.columns)
        ]

    def folder(self, partition_id: str) -> str:
        key = (
            f"{self.time_column}_pid"
            if self.archive.rename_folders
            else self.time_column
        )
        return f"{self.name}/{key}={partition_id}" if self.time_column else self.name

    def files(self, partition: _Partition) -> list[str]:
        num_files = math.ceil(partition.row_count / self.archive.rows_per_file)
        return [self.file(partition.partition_id, shard) for shard in range(num_files)]

    def file(self, partition_id: str, shard: int | str) -> str:
        return f"{self.folder(partition_id)}/part-{int(shard):05d}.{self.archive.file_format}"

    def records(self, partitions: list[_Partition]) -> DataFrame:
        """Return the partitions' rows in the archive schema, wrapped in a ``record`` struct."""
        predicate = self.partition_id().isin(
            [partition.partition_id for partition in partitions]
        )
        df = self.table.read_version(self.spark, self.version).where(predicate)
        column_to_rename = None if self.archive.rename_folders else self.time_column
        output_columns = [
            column(name).alias(f"{name}_pkey" if name == column_to_rename else name)
            for name in df.columns
            if name != self.version.partition_column
        ]
        return df.select(
            self.partition_id().alias("partition_id"),
            F.struct(*output_columns).alias("record"),
        )

    def export(self, partitions: list[_Partition]) -> None:
        """Write partitions, or finish committing the files staged by an interrupted run."""
        request = self.table.location, self.archive, partitions
        request_hash = hashlib.sha256(repr(request).encode()).hexdigest()
        resumable = self.archive.existing != "overwrite"
        write_and_commit(
            self.archive.location,
            lambda folder: self._write(self._due(partitions), folder),
            Batch(request_hash, self.version.number) if resumable else None,
            lambda name: self.file(*parse_partition_value(name).split()),
        )

    def _present(self, partition: _Partition) -> set[str]:
        folder = self.folder(partition.partition_id)
        return {
            f"{folder}/{name}"
            for name in storage.list_data_files(
                storage.join(self.archive.location, folder)
            )
        }

    def _due(self, partitions: list[_Partition]) -> list[_Partition]:
        if self.archive.existing == "skip":
            return [
                partition for partition in partitions if not self._present(partition)
            ]
        for partition in partitions:
            replaceable = (
                self.files(partition) if self.archive.existing == "overwrite" else []
            )
            if conflicting_files := self._present(partition).difference(replaceable):
                raise FileExistsError(
                    f"the archive already has {min(conflicting_files)}"
                )
        return partitions

    def _write(self, partitions: list[_Partition], folder: str) -> None:
        if not partitions:
            return
        shard_counts = F.map_from_arrays(
            F.lit([partition.partition_id for partition in partitions]),
            F.lit([len(self.files(partition)) for partition in partitions]),
        )
        shard = F.pmod(
            F.hash(F.monotonically_increasing_id()), shard_counts[F.col("partition_id")]
        )
        df = self.records(partitions).select(
            F.concat_ws(" ", "partition_id", shard).alias("_file"), "record.*"
        )
        writer = file_writer(
            repartition_across_cores(df, "_file"), self.archive.file_format
        )
        writer.option("compression", self.archive.codec).partitionBy("_file").save(
            folder
        )

    def verified(self, partitions: list[_Partition]) -> set[_Partition]:
        """Return the partitions whose archived files match the table by row count and checksum."""
        complete_partitions = [
            p for p in partitions if self._present(p) == set(self.files(p))
        ]
        if not complete_partitions:
            return set()
        source_df = self.records(complete_partitions)
        reader = self.spark.read.format(FORMATS[self.archive.file_format])
        files = [
            file for partition in complete_partitions for file in self.files(partition)
        ]
        reader = reader.schema(source_df.schema["record"].dataType)
        archived_df = scan_files(self.spark, reader, self.archive.location, files)
        source_checksums = _compute_partition_checksums(
            source_df, F.col("partition_id")
        )
        archive_checksums = _compute_partition_checksums(
            archived_df, parent_folder("file_path")
        )
        return {
            p
            for p in complete_partitions
            if source_checksums[p.partition_id]
            == archive_checksums.get(self.folder(p.partition_id))
        }

    def register(self, partitions: set[_Partition]) -> None:
        entries = [(*partition, self.files(partition)) for partition in partitions]
        if entries:
            self.archive.catalog.upsert(
                local_frame(self.spark, entries, _CATALOG_SCHEMA)
            )

    def purge(self, partitions: set[_Partition]) -> set[_Partition]:
        date_partitions = {p for p in partitions if p.partition_id.isdigit()}
        if date_partitions:
            days = {
                date.fromisoformat(p.partition_id).isoformat() for p in date_partitions
            }
            self.table.drop_partitions(days, self.version)
        return date_partitions


def _compute_partition_checksums(rows: DataFrame, partition: Column) -> dict[str, Row]:
    """Return the row count and sum of record hashes for each partition."""
    row_hash = F.xxhash64(row_json(["record"])).cast("decimal(20,0)")
    totals_df = rows.groupBy(partition).agg(F.struct(F.count("*"), F.sum(row_hash)))
    return dict(
        collect_distinct_values(
            totals_df.toDF("partition", "totals"), "partition", "totals"
        )
    )
