"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import io
import posixpath
import tempfile
from itertools import accumulate
from typing import BinaryIO, Self

from pyspark.sql import DataFrame, SparkSession

from millrace import session, storage

# Limit Arrow batches sent to Python workers to a few megabytes, regardless of document length.
_ARROW_BATCH_BYTES = "4m"

# Tables up to this size are coalesced to one partition, so processing them alone needs no shuffle.
# Iterative algorithms have few rows left in their final steps, however large the input was.
_SINGLE_TASK_BYTES = 1 << 20

_WRITE_CONF = {
    # Free disk space by deleting upstream shuffle files once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Avoid sorting the texts: use a shuffled hash join if every build-side partition is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure a Spark session for the operators in this package."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)
    return session.configure(spark)


class ScratchSpace:
    """Manages the temporary tables that one operator run writes under ``spark.checkpoint.dir``.

    Tables are deleted when the ``with`` block exits. Call ``keep`` on any that a returned
    DataFrame still depends on.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = configure(spark)
        self._folder = storage.RunScopedFolder(session.get_shared_folder(spark))
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.drop(*self._tables)

    @property
    def location(self) -> str:
        return self._folder.location

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        location = storage.join(self._folder.location, storage.unique_name())
        with session.temporary_settings(self._spark, _WRITE_CONF):
            df.write.parquet(location, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(location)
        if all(
            total_bytes <= _SINGLE_TASK_BYTES
            for total_bytes in accumulate(storage.file_sizes(location))
        ):
            table = table.coalesce(1)
        self._tables[table] = location
        return table

    def size(self, table: DataFrame) -> int:
        """Return the size of a materialized table in bytes."""
        return sum(storage.file_sizes(self._tables[table]))

    def keep(self, table: DataFrame) -> DataFrame:
        del self._tables[table]
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folder.remove(posixpath.basename(self._tables.pop(table)))


def open_spill_file(scratch_dir: str) -> BinaryIO:
    """Open a rewritable temporary file for one task in ``scratch_dir``, deleted on close.

    Object stores do not support in-place writes, so an in-memory buffer is used for them instead.
    Callers must bound its size.
    """
    if storage.is_local(scratch_dir):
        return tempfile.TemporaryFile(dir=storage.absolute_path(scratch_dir))
    return io.BytesIO()
