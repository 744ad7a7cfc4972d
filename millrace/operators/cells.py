"""Wide-column data conversions: one row per cell version, or one record per row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from millrace.functions.binary import to_big_endian_bytes, to_ieee754_bytes, to_base64
from millrace.functions.columns import column, columns
from millrace.operators.frames import broadcast_if_small
from millrace.operators.ordering import latest_per_key

CELL_KEY = ["row_key", "family", "qualifier", "ts_micros"]
MAX_CELLS_PER_WRITE = 100_000

# Avro schema for wide-row backup files.
WIDE_ROW_SCHEMA = {
    "type": "record",
    "name": "WideRow",
    "fields": [
        {"name": "key", "type": "bytes"},
        {
            "name": "cells",
            "type": {
                "type": "array",
                "items": {
                    "type": "record",
                    "name": "Cell",
                    "fields": [
                        {"name": "family", "type": "string"},
                        {"name": "qualifier", "type": "bytes"},
                        {"name": "timestamp", "type": "long"},
                        {"name": "value", "type": "bytes"},
                    ],
                },
            },
        },
    ],
}
WIDE_ROW_CELLS = (
    "array<struct<family:string,qualifier:binary,timestamp:bigint,value:binary>>"
)

_BYTE_WIDTHS = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}


def cells_to_wide_rows(cells: DataFrame, split_above: int | None = None) -> DataFrame:
    """Group cells into one record per row key, sorted by family, qualifier and newest first.

    A record must fit in one task. If ``split_above`` is set, larger rows are therefore salted into
    multiple records of about that many cells, which restore to the same table.
    """
    group_cols = ["row_key"]
    if split_above:
        group_cols.append("_record")
        splits = cells.groupBy("row_key").agg(
            F.ceil(F.count("*") / split_above).alias("_records")
        )
        with_splits = cells.join(
            broadcast_if_small(splits.where(F.col("_records") > 1)), "row_key", "left"
        )
        # Repartition explicitly, or a row's records would stay in the partition the join assigned.
        cells = with_splits.withColumn(
            "_record", F.pmod(F.xxhash64(*CELL_KEY), "_records")
        ).repartition(*group_cols)
    sortable = F.struct(
        "family", "qualifier", F.bitwise_not("ts_micros").alias("age"), "cell_value"
    )
    ordered = F.sort_array(F.collect_list(sortable))
    restored = F.transform(
        ordered, lambda cell: cell.withField("age", F.bitwise_not(cell["age"]))
    )
    records = cells.groupBy(group_cols).agg(
        restored.cast(WIDE_ROW_CELLS).alias("cells")
    )
    return records.select(F.col("row_key").alias("key"), "cells")


def wide_rows_to_mutations(rows: DataFrame, max_cells: int | None = None) -> DataFrame:
    """Split records into mutations of up to ``max_cells`` cells, starting at offset ``first``."""
    non_empty = rows.where(F.size("cells") > 0)
    if not max_cells:
        return non_empty.select("key", F.lit(0).alias("first"), "cells")
    mutations = F.transform(
        F.sequence(F.lit(0), F.size("cells") - 1, F.lit(max_cells)),
        lambda offset: F.struct(
            offset.alias("first"),
            F.slice("cells", offset + 1, max_cells).alias("cells"),
        ),
    )
    return non_empty.select("key", F.inline(mutations))


def mutations_to_cells(mutations: DataFrame) -> DataFrame:
    """Explode mutations into cells, dropping any with nulls and keeping the last per cell key."""
    exploded = mutations.select(
        "key", "first", F.posexplode("cells").alias("position", "cell")
    )
    cells = exploded.select(
        F.col("key").alias("row_key"),
        "cell.family",
        "cell.qualifier",
        F.col("cell.timestamp").alias("ts_micros"),
        F.col("cell.value").alias("cell_value"),
        (F.col("first") + F.col("position")).alias("position"),
    )
    return latest_per_key(cells.dropna(), CELL_KEY, F.col("position")).drop("position")


def rows_to_cells(
    rows: DataFrame, key_column: str, family: str, ts_micros: int
) -> DataFrame:
    """Unpivot each non-key column into a text cell. Nulls become empty cells."""
    pairs = [
        _make_cell_pair(F.lit(name), column(name).cast("string"))
        for name in rows.columns
        if name != key_column
    ]
    return _explode_to_cells(
        rows, column(key_column).cast("string"), F.array(*pairs), family, ts_micros
    )


def flatten_to_cells(
    rows: DataFrame,
    keys: Sequence[str],
    family: str,
    ts_micros: int,
    separator: str = "#",
) -> DataFrame:
    """Flatten rows into binary cells under a composite row key.

    Each non-key scalar column, array element, map key and map value becomes one cell.
    """
    key_parts = [
        _as_text(key, rows.schema[name].dataType)
        for name, key in zip(keys, columns(keys), strict=True)
    ]
    pairs_by_field = [
        _field_to_cell_pairs(field) for field in rows.schema if field.name not in keys
    ]
    pairs = F.flatten(F.array_compact(F.array(*pairs_by_field)))
    return _explode_to_cells(
        rows, F.array_join(F.array(*key_parts), separator, ""), pairs, family, ts_micros
    )


def _explode_to_cells(
    rows: DataFrame, row_key: Column, pairs: Column, family: str, ts_micros: int
) -> DataFrame:
    keyed = rows.select(row_key.cast("binary").alias("row_key"), pairs.alias("pairs"))
    return keyed.select("row_key", F.inline("pairs")).select(
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        F.lit(ts_micros).cast("long").alias("ts_micros"),
        "cell_value",
    )


def _make_cell_pair(qualifier: Column, value: Column) -> Column:
    cell_value = F.coalesce(value.cast("binary"), F.lit(b""))
    return F.struct(
        qualifier.cast("binary").alias("qualifier"), cell_value.alias("cell_value")
    )


def _field_to_cell_pairs(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType

    def to_indexed_pairs(
        items: Column, item_type: DataType, suffix: str = ""
    ) -> Column:
        return F.transform(
            items,
            lambda item, index: _make_cell_pair(
                F.concat(F.lit(f"{field.name}["), index, F.lit(f"]{suffix}")),
                _as_bytes(item, item_type),
            ),
        )

    if isinstance(data_type, ArrayType):
        return to_indexed_pairs(value, data_type.elementType)
    if isinstance(data_type, MapType):
        entries = F.sort_array(F.map_entries(value))
        return F.concat(
            to_indexed_pairs(entries["key"], data_type.keyType, ".key"),
            to_indexed_pairs(entries["value"], data_type.valueType, ".value"),
        )
    return F.array(_make_cell_pair(F.lit(field.name), _as_bytes(value, data_type)))


def _as_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case BinaryType():
            return value
        case BooleanType():
            return F.when(value, F.lit(b"\xff")).when(~value, F.lit(b"\0"))
        case IntegralType():
            return to_big_endian_bytes(value, _BYTE_WIDTHS[data_type.simpleString()])
        case FloatType() | DoubleType():
            return to_ieee754_bytes(value, _BYTE_WIDTHS[data_type.simpleString()])
    return _as_text(value, data_type)


def _as_text(value: Column, data_type: DataType) -> Column:
    match data_type:
        case BinaryType():
            return to_base64(value)
        case TimestampType():
            return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        case StringType() | NumericType() | BooleanType() | DateType():
            return value.cast("string")
    raise ValueError(f"a cell cannot hold {data_type.simpleString()}")
