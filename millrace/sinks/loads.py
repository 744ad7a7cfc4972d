"""Load valid records into a table and route failed records to its error table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.dead_letters import ERROR_TABLE_SUFFIX, dead_letter_columns
from millrace.operators.failures import raise_if_failures, split_once
from millrace.sinks.tables import Dispositions, write_table
from millrace.streaming.runs import Batch
from millrace.tables import Table


def error_table(table: Table) -> Table:
    return table.sibling(ERROR_TABLE_SUFFIX)


@dataclass(frozen=True)
class TableLoader:
    """Writes the ``row`` struct of valid records, and the ``original`` and ``time`` of failed ones.

    The source columns listed in ``carry`` are stored in both the target and error tables for lineage.
    """

    table: Table
    original: Column
    time: Column
    carry: Sequence[str] = ()
    dispositions: Dispositions = Dispositions()
    strict: bool = False

    def prepare(self, records: DataFrame) -> TableLoader:
        """Create both tables so they can be queried before the first micro-batch arrives."""
        output_schema = self._outputs(records).schema
        self.dispositions.prepare(self.table, output_schema["loaded"].dataType)
        error_table(self.table).create(output_schema["dead"].dataType)
        return self

    def __call__(self, records: DataFrame, batch: Batch | None = None) -> None:
        with split_once(self._outputs(records)) as (valid_df, failed_df):
            if self.strict:
                raise_if_failures(failed_df)
            write_table(
                valid_df.select("loaded.*"), self.table, self.dispositions, batch=batch
            )
            error_table(self.table).append(failed_df.select("dead.*"), batch)

    def _outputs(self, records: DataFrame) -> DataFrame:
        """Select only the output columns, to avoid caching the raw payloads of valid records."""
        dead_letter = F.struct(
            *dead_letter_columns(records, self.original, self.time), *self.carry
        )
        return records.select(
            "failure",
            F.struct(*self.carry, "row.*").alias("loaded"),
            F.when(F.col("failure").isNotNull(), dead_letter).alias("dead"),
        )
