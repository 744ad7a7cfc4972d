"""SQL databases over JDBC: parallel reads and writes, catalog lookups and transactions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

_JDBC_BATCH_SIZE = 1000


class Constraints(NamedTuple):
    keys: list[str]
    required: set[str]
    sizes: dict[str, int]


@dataclass(frozen=True)
class Database:
    """A database that is reachable from the Spark driver and all executors.

    ``properties`` holds JDBC settings such as ``user``, ``password`` and the JDBC driver class
    name. No job opens more than ``max_connections`` connections per table.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> str:
        """The SQL dialect from the JDBC URL, such as ``postgresql``, ``mysql`` or ``derby``."""
        return self.url.split(":")[1]

    def quote(self, *names: str | None) -> str:
        """Quote an identifier, preserving case. Multiple names form a qualified identifier."""
        quote_char = "`" if self.dialect == "mysql" else '"'
        return ".".join(
            quote_char + name.replace(quote_char, quote_char * 2) + quote_char
            for name in names
            if name
        )

    def read(
        self, spark: SparkSession, query: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a query result, using one connection per range of ``partition_column``.

        The column must be an integer, date or timestamp. Nulls and outliers are included.
        """

        def load(sql: str, **options: Any) -> DataFrame:
            reader = spark.read.format("jdbc").options(**self.properties, **options)
            return reader.load(
                url=self.url, dbtable=f"({sql}) q", fetchsize=_JDBC_BATCH_SIZE
            )

        if partition_column is None:
            return load(query)
        quoted_column = self.quote(partition_column)
        lower_bound, upper_bound = load(
            f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM ({query}) b"
        ).first()
        if lower_bound is None:
            return load(query)
        return load(
            query,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.max_connections,
        )

    def append(
        self, rows: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Insert rows in batches from all tasks, creating the quoted ``table`` if it is missing."""
        writer = rows.write.format("jdbc").options(**self.properties)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save(
            mode="append",
            url=self.url,
            dbtable=table,
            batchsize=_JDBC_BATCH_SIZE,
            numPartitions=self.max_connections,
        )

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction."""
        with (
            self._transaction(spark) as connection,
            closing(connection.createStatement()) as cursor,
        ):
            for statement in statements:
                cursor.executeUpdate(statement)

    def single_value(self, spark: SparkSession, query: str) -> Any:
        """Return the first column of a query's first row, or None if there are no rows."""
        with (
            self._transaction(spark) as connection,
            closing(connection.createStatement()) as cursor,
        ):
            result_set = cursor.executeQuery(query)
            return result_set.getObject(1) if result_set.next() else None

    def constraints(
        self, spark: SparkSession, schema: str | None, table: str
    ) -> Constraints | None:
        """Return a table's constraints from the catalog, or None if the table does not exist."""
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            if self.dialect == "mysql":
                table_identifier = (schema or connection.getCatalog(), None, table)
            else:
                table_identifier = (None, schema or connection.getSchema(), table)
            column_rows = _fetch_rows(
                metadata.getColumns(*table_identifier, "%"),
                "TABLE_NAME",
                "COLUMN_NAME",
                "IS_NULLABLE",
                "COLUMN_SIZE",
            )
            table_columns = [
                details for table_name, *details in column_rows if table_name == table
            ]
            if not table_columns:
                return None
            primary_keys = _fetch_rows(
                metadata.getPrimaryKeys(*table_identifier), "KEY_SEQ", "COLUMN_NAME"
            )
            return Constraints(
                keys=[name for _, name in sorted(primary_keys)],
                required={
                    name for name, nullable, _ in table_columns if nullable == "NO"
                },
                sizes={name: size for name, _, size in table_columns},
            )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        # PySpark can only read and insert, so other statements use the session's JVM directly.
        java = spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _fetch_rows(result_set: Any, *column_names: str) -> list[tuple]:
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, column_names))
            for _ in iter(result_set.next, False)
        ]
