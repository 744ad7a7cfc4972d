"""Table sources: a stored table, a catalog name, Parquet files or a query."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.tables import Table


@dataclass(frozen=True)
class Query:
    """A Spark SQL query over the catalog. It can also reference ``tables`` as ``{name}``."""

    sql: str
    tables: Mapping[str, Source] = field(default_factory=dict)


Source = DataFrame | Table | Query | str


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source. Strings with a slash are Parquet locations; others are catalog names."""
    match source:
        case Table():
            return source.read(spark)
        case Query(sql, tables):
            return spark.sql(
                sql,
                **{name: read_table(spark, table) for name, table in tables.items()},
            )
        case str():
            return spark.read.parquet(source) if "/" in source else spark.table(source)
    return source


def read_partitions(
    spark: SparkSession, source: Source, where: Column | str | None
) -> DataFrame:
    """Read a source with an optional filter, pruning the partitions that it excludes."""
    df = read_table(spark, source)
    return df if where is None else df.where(where)
