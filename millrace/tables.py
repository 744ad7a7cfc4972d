"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and is then committed by writing a small version file. Readers see
a consistent snapshot, a failed job changes nothing, and replayed micro-batches are detected.
A table supports one writer at a time. Files are never deleted; see ``Table.obsolete_folders``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from millrace import storage
from millrace.functions.columns import column, columns, is_true
from millrace.operators.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    empty_frame,
)
from millrace.operators.merges import upsert
from millrace.operators.ordering import latest_per_key
from millrace.sources.patterns import escape_glob
from millrace.streaming.runs import Batch

_BUCKET_COLUMN = "_bucket"

# In the delta for version n, rank 2n deletes a key and 2n + 1 upserts it. The highest rank wins.
_RANK_COLUMN = "_rank"

_MAX_CHAIN_LENGTH = 16
_MAX_DELTAS = 8
_MAX_FOLDER_NAME_LENGTH = 200
_DIGEST_PREFIX = "+"


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot.

    The base data is in the ``folders`` of versions ``since`` through ``number``, and ``deltas``
    override it by key. ``deltas`` maps each delta folder to its size in bytes, oldest first.
    """

    number: int = 0
    since: int = 1
    folders: Sequence[str] = ()
    fields: Sequence[dict] = ()
    partition_column: str | None = None
    batches: dict[str, int] = field(default_factory=dict)
    buckets: int = 1
    tombstone: str | None = None
    keys: Sequence[str] = ()
    deltas: dict[str, int] = field(default_factory=dict)
    base_bytes: int | None = None
    name: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField.fromJson(entry) for entry in self.fields])

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def successor(
        self, schema: StructType, batch: Batch | None, **overrides
    ) -> Version:
        batches = (
            {**self.batches, batch.stream: batch.number} if batch else self.batches
        )
        fields = schema.toNullable().jsonValue()["fields"]
        return replace(
            self, number=self.number + 1, fields=fields, batches=batches, **overrides
        )


@dataclass(frozen=True)
class Table:
    """A table at a storage location, optionally partitioned by one column."""

    location: str
    name: str | None = field(default=None, kw_only=True, compare=False)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        number = self._versions.last() if number is None else number
        return Version(**self._versions.read(number)) if number else Version()

    def exists(self) -> bool:
        return self.version().number > 0

    def sibling(self, suffix: str) -> Table:
        """Return the table at this table's location with ``suffix`` appended."""
        return Table(
            self.location.rstrip("/") + suffix, name=self.name and self.name + suffix
        )

    def keyed(
        self, keys: Sequence[str], tombstone_column: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.location, keys, tombstone_column, name=self.name)

    def read(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        version = version or self.version()
        df = self.read_version(spark, version)
        return (
            df.where(~is_true(column(version.tombstone))) if version.tombstone else df
        )

    def read_version(self, spark: SparkSession, version: Version) -> DataFrame:
        """Read all rows of a version, including tombstones."""
        return self._with_deltas(
            self._scan(spark, version, self._live_folders(version)), version
        )

    def create(self, schema: StructType, partition_column: str | None = None) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(
                Version().successor(schema, None, partition_column=partition_column)
            )

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partition_column: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Append rows. New columns are added to the schema and are null for existing rows.

        Set ``clustered`` to skip the shuffle when each task already covers only a few partitions.
        """
        current = self.version()
        if current.holds(batch):
            return
        if current.buckets > 1 or current.deltas:
            raise ValueError(
                f"{self.location} is organised by key and takes only updates"
            )
        if current.number == 0:
            current = replace(current, partition_column=partition_column)
        elif partition_column not in (None, current.partition_column):
            raise ValueError(
                f"{self.location} is not partitioned by {partition_column}"
            )
        schema = _merge_schemas(current.schema, rows.schema)
        folder = self._write(rows, current.partition_column, clustered)
        if current.number - current.since < _MAX_CHAIN_LENGTH:
            self._publish(
                current.successor(schema, batch, folders=[folder], base_bytes=None)
            )
        else:
            # Checkpoint the full folder list to limit how many version files readers must open.
            self._restart(
                current, schema, [*self._live_folders(current), folder], batch
            )

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partition_column: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        current = self.version()
        folder = self._write(rows, partition_column)
        layout = {"partition_column": partition_column, "buckets": 1}
        self._restart(current, rows.schema, [folder], batch, **layout)

    def partition_values(self) -> set[str]:
        folders = self._live_folders(self.version())
        return {
            _parse_partition_value(part)
            for folder in folders
            for part in self._partitions_of(folder)
        }

    def drop_partitions(self, values: Collection[str], version: Version) -> None:
        """Drop the given partitions, failing if the table has changed since ``version``."""
        if version.partition_column is None or version.deltas:
            raise ValueError(f"{self.location} is not partitioned")
        _, remaining = self._split_folders(version, values)
        self._restart(version, version.schema, remaining)

    def compact(self, spark: SparkSession) -> None:
        """Compact the small files left by a long-running stream into a single load."""
        current = self.version()
        df = self.read_version(spark, current).hint("rebalance")
        folder = self._write(df, current.partition_column)
        self._restart(current, current.schema, [folder], buckets=1)

    def restore(self, version: Version) -> None:
        """Restore the table to an earlier version."""
        number = self.version().number + 1
        folders = self._live_folders(version)
        self._publish(replace(version, number=number, since=number, folders=folders))

    def obsolete_folders(self) -> list[str]:
        """List folders the table no longer uses. They can be deleted while the table is idle."""
        current = self.version()
        live = {*self._live_folders(current), *current.deltas}
        all_folders = {
            name.rpartition("/")[0] for name in storage.list_data_files(self._data)
        }
        unused = [
            name for name in all_folders if not {name, name.partition("/")[0]} & live
        ]
        return [storage.join(self._data, name) for name in sorted(unused)]

    @property
    def _data(self) -> str:
        return storage.join(self.location, "data")

    @property
    def _versions(self) -> storage.Journal:
        return storage.Journal(storage.join(self.location, "_versions"))

    def _publish(self, version: Version) -> None:
        named_version = replace(version, name=self.name or version.name)
        self._versions.write(version.number, asdict(named_version))

    def _restart(
        self,
        current: Version,
        schema: StructType,
        folders: list[str],
        batch: Batch | None = None,
        **overrides,
    ) -> None:
        overrides |= {
            "folders": folders,
            "since": current.number + 1,
            "deltas": {},
            "base_bytes": None,
        }
        self._publish(current.successor(schema, batch, **overrides))

    def _live_folders(self, version: Version) -> list[str]:
        version_numbers = range(version.since, version.number + 1)
        return [
            folder
            for number in version_numbers
            for folder in self.version(number).folders
        ]

    def _split_folders(
        self, version: Version, values: Collection[str]
    ) -> tuple[list, list]:
        """Split the partition folders into those matching ``values`` and the rest."""
        matched, remaining = [], []
        for folder in self._live_folders(version):
            for partition in self._partitions_of(folder):
                (
                    matched
                    if _parse_partition_value(partition) in values
                    else remaining
                ).append(partition)
        return matched, remaining

    def _partitions_of(self, folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        entries = storage.list_folder(storage.join(self._data, folder))
        return [
            f"{folder}/{name}" for name, entry in entries.items() if not entry.is_file
        ]

    def _scan(
        self, spark: SparkSession, version: Version, folders: list[str]
    ) -> DataFrame:
        if version.number == 0:
            raise FileNotFoundError(f"there is no table at {self.location}")
        if not folders:
            return empty_frame(spark, version.schema)
        return self._read_folders(spark, version.schema, folders)

    def _read_folders(
        self, spark: SparkSession, schema: StructType, folders: Collection[str]
    ) -> DataFrame:
        paths = [escape_glob(storage.join(self._data, folder)) for folder in folders]
        reader = spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*paths).select(columns(schema.names))

    def _with_deltas(
        self, base_df: DataFrame, version: Version, keys: DataFrame | None = None
    ) -> DataFrame:
        """Apply the version's deltas to the base rows, optionally filtering to ``keys``."""

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else _null_safe_join(rows, keys, version.keys, "left_semi")
            )

        if not version.deltas:
            return filter_by_keys(base_df)
        deltas_df = self._read_folders(
            base_df.sparkSession, _add_rank_field(version.schema), version.deltas
        )
        latest_df = latest_per_key(
            filter_by_keys(deltas_df), version.keys, F.col(_RANK_COLUMN)
        )
        can_broadcast = sum(version.deltas.values()) <= MAX_BROADCAST_BYTES // 8
        changed_df = F.broadcast(deltas_df) if can_broadcast else deltas_df
        unchanged_df = _null_safe_join(
            filter_by_keys(base_df), changed_df, version.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            latest_df.where(F.col(_RANK_COLUMN) % 2 == 1).drop(_RANK_COLUMN)
        )

    def _size(self, folders: Collection[str]) -> int:
        return sum(
            sum(storage.file_sizes(storage.join(self._data, name))) for name in folders
        )

    def _write(
        self, rows: DataFrame, partition_column: str | None, clustered: bool = False
    ) -> str:
        if partition_column and not clustered:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            rows = rows.hint("rebalance", column(partition_column))
        folder = f"_load=x{storage.unique_name()}"
        rows.write.parquet(
            storage.join(self._data, folder), partitionBy=partition_column
        )
        return folder


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key, where update cost scales with the change set.

    An update reads the existing rows for its keys and writes only their new state as a delta. The
    base is rewritten once the deltas exceed a quarter of its size, or while it is small enough
    that a rewrite is cheaper. The base is stored in hash buckets of up to ``bucket_bytes``, so
    looking up a few keys reads only a few files.

    Rows whose ``tombstone`` column is true are soft deletes, visible to merges but not to readers.
    """

    keys: Sequence[str]
    tombstone: str | None = None
    bucket_bytes: int = 256 << 20

    def candidates(self, changes_df: DataFrame) -> DataFrame:
        """Return the existing rows, including tombstones, that match a key in ``changes_df``."""
        current = self._measured_version()
        return self._stored(current, self._keys_of(changes_df, current))

    def upsert(self, rows: DataFrame, action_column: str | None = None) -> None:
        """Insert or replace rows by key. ``rows`` must not contain duplicate keys."""
        merge_fn = partial(
            upsert, rows=rows, keys=self.keys, action_column=action_column
        )
        self.update(rows, merge_fn, marks_rows=action_column)

    def update(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        candidates_df: DataFrame | None = None,
        marks_rows: str | None = None,
    ) -> None:
        """Apply ``merge_fn`` to the rows ``changes_df`` may affect and replace them with the result.

        ``changes_df`` may be evaluated several times, so its keys must be deterministic. Pass
        ``candidates_df`` to reuse the result of ``candidates`` instead of reading it again.
        ``marks_rows`` names a column that ``merge_fn`` also backfills for unchanged rows if the
        table does not have it yet.
        """
        spark = changes_df.sparkSession
        current = self._measured_version()
        if current.holds(batch):
            return
        if current.number == 0:
            self._rewrite(
                current, merge_fn(empty_frame(spark, changes_df.schema)), batch
            )
        elif (
            self._is_tiny(current)
            or self._buckets_needed(current) > current.buckets
            or 4 * sum(current.deltas.values()) > current.base_bytes
            or marks_rows not in (None, *current.schema.names)
        ):
            self._rewrite(current, merge_fn(self.read_version(spark, current)), batch)
        else:
            keys = self._keys_of(changes_df, current)
            existing_df = (
                self._stored(current, keys) if candidates_df is None else candidates_df
            )
            self._add_delta(current, keys, merge_fn(existing_df), batch)

    def _rewrite(self, current: Version, rows: DataFrame, batch: Batch | None) -> None:
        schema = _merge_schemas(current.schema, rows.schema)
        num_buckets = self._buckets_needed(current)
        if num_buckets > 1:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(schema, num_buckets))
        folder = self._write(rows, _BUCKET_COLUMN if num_buckets > 1 else None)
        self._restart(current, schema, [folder], batch, buckets=num_buckets)
        # An initial load's size is unknown until written. Bucket it now so later batches need not.
        committed = self._measured_version()
        if num_buckets == 1 and self._buckets_needed(committed) > 1:
            self._rewrite(
                committed, self.read_version(rows.sparkSession, committed), None
            )

    def _add_delta(
        self, current: Version, keys: DataFrame, rows: DataFrame, batch: Batch | None
    ) -> None:
        schema = _merge_schemas(current.schema, rows.schema)
        rank = F.lit(2 * (current.number + 1)).cast("long")
        deletes_df = keys.withColumn(_RANK_COLUMN, rank)
        upserts_df = rows.withColumn(_RANK_COLUMN, rank + 1)
        delta_df = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
        folder = self._write(delta_df.hint("rebalance"), None)
        deltas = self._few_deltas(
            rows.sparkSession, schema, {**current.deltas, folder: self._size([folder])}
        )
        folders = self._live_folders(current)
        since = current.number + 1
        self._publish(
            current.successor(
                schema, batch, folders=folders, since=since, deltas=deltas
            )
        )

    def _few_deltas(
        self, spark: SparkSession, schema: StructType, deltas: dict[str, int]
    ) -> dict[str, int]:
        """Compact the newest deltas if there are too many, stopping at one larger than their total."""
        if len(deltas) <= _MAX_DELTAS:
            return deltas
        to_compact = dict([deltas.popitem(), deltas.popitem()])
        while deltas and [*deltas.values()][-1] <= sum(to_compact.values()):
            to_compact.update([deltas.popitem()])
        deltas_df = self._read_folders(spark, _add_rank_field(schema), to_compact)
        folder = self._write(
            latest_per_key(deltas_df, self.keys, F.col(_RANK_COLUMN)), None
        )
        return {**deltas, folder: self._size([folder])}

    def _publish(self, version: Version) -> None:
        super()._publish(
            replace(version, tombstone=self.tombstone or version.tombstone)
        )

    def _measured_version(self) -> Version:
        current = self.version()
        if current.deltas and list(current.keys) != list(self.keys):
            raise ValueError(f"{self.location} is keyed by {', '.join(current.keys)}")
        base_bytes = current.base_bytes or self._size(self._live_folders(current))
        return replace(current, keys=self.keys, base_bytes=base_bytes)

    def _is_tiny(self, version: Version) -> bool:
        return version.base_bytes <= self.bucket_bytes // 256

    def _buckets_needed(self, version: Version) -> int:
        return max(
            version.buckets, 1 << (version.base_bytes // self.bucket_bytes).bit_length()
        )

    def _bucket(self, schema: StructType, num_buckets: int) -> Column:
        key_columns = [column(name).cast(schema[name].dataType) for name in self.keys]
        return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))

    def _keys_of(self, changes_df: DataFrame, version: Version) -> DataFrame:
        key_columns = [
            column(name).cast(version.schema[name].dataType).alias(name)
            for name in self.keys
        ]
        keys = changes_df.select(key_columns)
        return keys if self._is_tiny(version) else broadcast_if_small(keys.distinct())

    def _stored(self, version: Version, keys: DataFrame) -> DataFrame:
        folders = self._live_folders(version)
        if version.buckets > 1:
            affected_buckets = (
                keys.select(self._bucket(version.schema, version.buckets))
                .distinct()
                .collect()
            )
            folders, _ = self._split_folders(
                version, {str(bucket) for (bucket,) in affected_buckets}
            )
        return self._with_deltas(
            self._scan(keys.sparkSession, version, folders), version, keys
        )


@dataclass(frozen=True)
class Dataset:
    """A folder of tables. Table names may come from data, so they are escaped or hashed."""

    location: str

    def table(self, name: str) -> Table:
        folder = quote(name, safe="") or "%"
        if folder[0] in "._":
            folder = f"%{ord(folder[0]):02X}{folder[1:]}"
        if len(folder) > _MAX_FOLDER_NAME_LENGTH:
            folder = _DIGEST_PREFIX + hashlib.sha256(name.encode()).hexdigest()
        return Table(storage.join(self.location, folder), name=name)

    def keyed(
        self, name: str, keys: Sequence[str], tombstone_column: str | None = None
    ) -> KeyedTable:
        return self.table(name).keyed(keys, tombstone_column)

    def table_names(self) -> list[str]:
        def resolve_table_name(folder: str) -> str:
            if folder.startswith(_DIGEST_PREFIX):
                return (
                    Table(storage.join(self.location, folder)).version().name or folder
                )
            return "" if folder == "%" else unquote(folder)

        names = map(resolve_table_name, storage.list_folder(self.location))
        return sorted(name for name in names if self.table(name).exists())


def _parse_partition_value(partition: str) -> str:
    return unquote(partition.rpartition("=")[2])


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    aliases = {name: f"_other_key_{position}" for position, name in enumerate(keys)}
    conditions = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(
        other_df.select(columns(keys)).toDF(*aliases.values()), conditions, how
    )


def _add_rank_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_RANK_COLUMN, LongType())])


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    fields_by_name = {old.name.lower(): old for old in existing}
    for new in incoming:
        old = fields_by_name.setdefault(new.name.lower(), new)
        old_type = old.dataType.simpleString()
        new_type = new.dataType.simpleString()
        if old_type != new_type:
            raise ValueError(
                f"column {old.name} is {old_type} and cannot take {new_type}"
            )
    return StructType(list(fields_by_name.values()))
