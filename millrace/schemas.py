"""Schema files, table specs and additive schema evolution."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace import storage
from millrace.functions.columns import columns

# Type names used in schema files and import manifests.
TYPE_NAMES = {
    "STRING": StringType(),
    "JSON": StringType(),
    "BYTES": BinaryType(),
    "BOOL": BooleanType(),
    "BOOLEAN": BooleanType(),
    "INT32": IntegerType(),
    "INT64": LongType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "DATE": DateType(),
    "TIME": StringType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
}

# Source database types, grouped by their Spark type in a replica. Unlisted types map to string.
SOURCE_TYPES = {
    LongType(): ("BIT", "TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "BIGINT"),
    DoubleType(): ("FLOAT", "REAL", "DOUBLE", "BINARY_FLOAT", "BINARY_DOUBLE"),
    DecimalType(38, 9): ("DECIMAL", "NUMERIC", "NUMBER"),
    BinaryType(): ("BINARY", "VARBINARY", "RAW", "LONG_RAW"),
    DateType(): ("DATE",),
    TimestampType(): ("DATETIME", "TIMESTAMP"),
}

Schema = StructType | str
KnownTypes = Schema | Mapping[str, str] | None


def load_schema(schema: Schema) -> StructType:
    """Load a schema from a ``StructType``, a DDL string or the path of a ``.json`` schema file.

    A schema file lists fields as ``{"name", "type", "mode", "fields"}``. The list may be at the
    top level or wrapped in an object with a single key.
    """
    if isinstance(schema, StructType):
        return schema
    if not schema.endswith(".json"):
        return StructType.fromDDL(schema)
    fields = storage.read_json(schema)
    if isinstance(fields, dict):
        (fields,) = fields.values()
    return StructType([_parse_schema_field(entry) for entry in fields])


def column_types(source: KnownTypes) -> dict[str, DataType]:
    """Map column names to types, given a schema or a source catalog like ``{"id": "INT(11)"}``."""
    if not isinstance(source, Mapping):
        return (
            {column.name: column.dataType for column in load_schema(source)}
            if source
            else {}
        )
    types_by_name = {
        name: data_type for data_type, names in SOURCE_TYPES.items() for name in names
    }
    base_types = {
        column: re.match(r"\w*", sql_type)[0] for column, sql_type in source.items()
    }
    return {
        column: types_by_name.get(base_type.upper(), StringType())
        for column, base_type in base_types.items()
    }


def parse_type_name(name: str) -> DataType:
    """Return the Spark type for a name like ``INT64`` or ``STRING(MAX)``, ignoring any length."""
    base_type = name.partition("(")[0].upper()
    if base_type not in TYPE_NAMES:
        raise ValueError(f"unknown column type {name!r}")
    return TYPE_NAMES[base_type]


def _parse_schema_field(entry: Mapping) -> StructField:
    if entry["type"].upper() in ("RECORD", "STRUCT"):
        data_type = StructType(
            [_parse_schema_field(child) for child in entry["fields"]]
        )
    else:
        data_type = parse_type_name(entry["type"])
    mode = entry.get("mode", "NULLABLE").upper()
    if mode not in ("NULLABLE", "REQUIRED", "REPEATED"):
        raise ValueError(f"unknown mode {mode!r} of column {entry['name']!r}")
    if mode == "REPEATED":
        data_type = ArrayType(data_type)
    return StructField(entry["name"], data_type, nullable=mode != "REQUIRED")


def normalize_type(data_type: DataType) -> DataType:
    """Recursively strip metadata and nullability constraints from a type."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(child.name, normalize_type(child.dataType))
                    for child in data_type
                ]
            )
        case ArrayType():
            return ArrayType(normalize_type(data_type.elementType))
        case MapType():
            return MapType(
                normalize_type(data_type.keyType), normalize_type(data_type.valueType)
            )
    return data_type


def member_name(column: StructField) -> str:
    """Return the JSON key that a column maps to."""
    return column.metadata.get("member", column.name)


def evolve_schema(
    schema: StructType,
    json_keys: Iterable[str],
    known_types: Mapping[str, DataType],
    reserved: Iterable[str] = (),
) -> StructType:
    """Add a column for each new JSON key, using its known type or defaulting to string.

    Existing columns are never dropped or retyped. JSON keys are case-sensitive and Spark column
    names are not, so a name that collides with an existing or ``reserved`` name gets a suffix, and
    the original key is stored in the column metadata.
    """
    fields = list(schema.fields)
    used_names = {name.lower() for name in ["", *schema.names, *reserved]}
    for key in sorted(set(json_keys) - {member_name(column) for column in fields}):
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        data_type = known_types.get(key, StringType())
        fields.append(
            StructField(name, data_type, True, {} if name == key else {"member": key})
        )
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a relational table.

    ``references`` maps each parent or referenced table to the foreign key columns in this table.
    ``generated`` maps each generated column to its SQL expression.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    references: Mapping[str, Sequence[str]] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        foreign_keys = [name for names in self.references.values() for name in names]
        unknown_columns = {*self.keys, *foreign_keys, *self.generated} - set(
            self.schema.names
        )
        if unknown_columns:
            raise ValueError(
                f"table {self.name} has no columns {sorted(unknown_columns)}"
            )

    @property
    def stored_fields(self) -> list[StructField]:
        return [column for column in self.schema if column.name not in self.generated]

    def complete(self, rows: DataFrame) -> DataFrame:
        """Compute the generated columns and project ``rows`` to the table's columns."""
        generated_columns = {
            name: F.expr(expression).cast(self.schema[name].dataType)
            for name, expression in self.generated.items()
        }
        return rows.withColumns(generated_columns).select(columns(self.schema.names))

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, value: Mapping) -> TableSpec:
        return cls(**{**value, "schema": StructType.fromJson(value["schema"])})


def sort_by_dependency(
    specs: Iterable[TableSpec], names: Iterable[str] = ()
) -> list[TableSpec]:
    """Topologically sort the named tables (default: all) and their dependencies, parents first."""
    specs_by_name = {spec.name: spec for spec in specs}
    sorted_specs: list[TableSpec] = []
    visited: set[str] = set()

    def visit(name: str) -> None:
        if name not in specs_by_name:
            raise ValueError(f"unknown table {name!r}")
        if name not in visited:
            visited.add(name)
            for parent in specs_by_name[name].references:
                visit(parent)
            sorted_specs.append(specs_by_name[name])

    for name in list(names) or specs_by_name:
        visit(name)
    return sorted_specs
