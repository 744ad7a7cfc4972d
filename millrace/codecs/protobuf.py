"""Decode protobuf messages into Spark rows using the optional ``protobuf`` package."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

try:
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        message_factory,
        text_format,
    )
except ImportError:
    descriptor_pb2 = None

MAX_DEPTH = 15


def _new_descriptor_set() -> Any:
    if descriptor_pb2 is None:
        raise ImportError(
            "protobuf messages and TFRecord files need the protobuf package"
        )
    return descriptor_pb2.FileDescriptorSet()


def compile_descriptors(text: str) -> bytes:
    """Convert a text-format descriptor set to binary, without requiring ``protoc``."""
    descriptors = _new_descriptor_set()
    return text_format.Parse(text, descriptors).SerializeToString()


@cache
def message_class(descriptors: bytes, name: str) -> type:
    files = _new_descriptor_set().FromString(descriptors).file
    pool = descriptor_pool.DescriptorPool()
    for file in files:
        pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(name))


@dataclass(frozen=True)
class MessageType:
    """A message type from a binary descriptor set.

    Column names are lowerCamelCase unless ``preserve_names`` is set.
    """

    descriptors: bytes
    name: str
    preserve_names: bool = False

    def schema(self) -> StructType:
        return self._struct(message_class(self.descriptors, self.name).DESCRIPTOR, 1)

    def decode(self, payload: bytes) -> dict:
        """Return the payload's populated fields. Enums decode to names, or numbers if unknown."""
        message = message_class(self.descriptors, self.name).FromString(payload)
        if not message.IsInitialized():
            raise ValueError("a required field is missing")
        return self._row(message)

    def _column_name(self, field: Any) -> str:
        return field.name if self.preserve_names else field.json_name

    def _struct(self, descriptor: Any, depth: int) -> StructType:
        if depth > MAX_DEPTH:
            raise ValueError(
                f"{self.name} is recursive or nested deeper than {MAX_DEPTH} levels"
            )
        return StructType(
            [
                StructField(self._column_name(field), self._type(field, depth))
                for field in descriptor.fields
            ]
        )

    def _type(self, field: Any, depth: int) -> DataType:
        if _is_map(field):
            key_field, value_field = self._struct(field.message_type, depth + 1)
            return MapType(key_field.dataType, value_field.dataType)
        scalar_types = {
            field.CPPTYPE_BOOL: BooleanType(),
            field.CPPTYPE_INT32: IntegerType(),
            field.CPPTYPE_UINT32: LongType(),
            field.CPPTYPE_INT64: LongType(),
            field.CPPTYPE_UINT64: DecimalType(20, 0),
            field.CPPTYPE_FLOAT: FloatType(),
            field.CPPTYPE_DOUBLE: DoubleType(),
            field.CPPTYPE_ENUM: StringType(),
            field.CPPTYPE_STRING: (
                BinaryType() if field.type == field.TYPE_BYTES else StringType()
            ),
        }
        data_type = scalar_types.get(field.cpp_type) or self._struct(
            field.message_type, depth + 1
        )
        return ArrayType(data_type) if field.is_repeated else data_type

    def _row(self, message: Any) -> dict:
        row = {}
        for field, value in message.ListFields():
            if not field.is_repeated:
                converted = self._value(field, value)
            elif _is_map(field):
                value_field = field.message_type.fields_by_name["value"]
                converted = [
                    (key, self._value(value_field, value[key])) for key in sorted(value)
                ]
            else:
                converted = [self._value(field, item) for item in value]
            row[self._column_name(field)] = converted
        return row

    def _value(self, field: Any, value: Any) -> Any:
        if field.message_type:
            return self._row(value)
        if field.enum_type:
            enum_value = field.enum_type.values_by_number.get(value)
            return enum_value.name if enum_value else str(value)
        return value


def _is_map(field: Any) -> bool:
    return field.message_type is not None and field.message_type.GetOptions().map_entry
