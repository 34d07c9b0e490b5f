"""Column expressions for filtering, aggregating, comparing and hashing rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    map_keys,
    map_values,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_DIGEST_LENGTH = 64

# The default JSON formats truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def typed_literals(
    values: Mapping[str, object], schema: StructType
) -> dict[str, Column]:
    """Convert each value to a literal cast to its column's type in `schema`."""
    return {
        name: lit(None if value is None else str(value)).cast(schema[name].dataType)
        for name, value in values.items()
    }


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps the rows where it was null."""
    return coalesce(condition, lit(False))


def is_set(flag: str) -> Column:
    """Check that an integer or boolean flag column is neither null nor 0."""
    return is_true(col(flag).cast("long") != 0)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if condition is None else when(condition, value)))


def comparable_columns(schema: StructType) -> list[Column]:
    """Return all columns sorted by name. Spark cannot compare maps, so columns containing them become JSON."""
    columns = []
    for field in sorted(schema, key=lambda field: field.name):
        value = col(quoted(field.name))
        has_map = "map<" in field.dataType.simpleString()
        columns.append(
            to_json(value, _LOSSLESS_JSON_OPTIONS).alias(field.name)
            if has_map
            else value
        )
    return columns


def whole_row(schema: StructType) -> Column:
    """Pack all columns into a struct for null-safe row comparison.

    Long string and binary values are replaced by their SHA-256 digests to avoid shuffling them.
    """
    fields = sorted(schema, key=lambda field: field.name)
    return struct(*map(_digest_if_long, fields, comparable_columns(schema)))


def _digest_if_long(field: StructField, value: Column) -> Column:
    if not isinstance(field.dataType, (StringType, BinaryType)):
        return value
    # Unhashed values are always shorter than a digest, so the two cannot collide.
    digest = sha2(value, 256).cast(field.dataType)
    return (
        when(octet_length(value) < _DIGEST_LENGTH, value)
        .otherwise(digest)
        .alias(field.name)
    )


def differing_columns(left: Column, right: Column, names: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the columns that differ between two row structs."""
    changed = (
        when(~left[name].eqNullSafe(right[name]), lit(name)) for name in sorted(names)
    )
    return concat_ws(",", *changed)


def fingerprint(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit hash of a row."""
    fields = sorted(schema, key=lambda field: field.name)
    parts = (
        part
        for field in fields
        for part in _hash_inputs(col(quoted(field.name)), field.dataType)
    )
    return xxhash64(lit(seed), *parts)


def _hash_inputs(value: Column, dtype: DataType) -> list[Column]:
    """Build hash inputs with explicit null flags and array lengths, which Spark's hash ignores at any depth."""
    if isinstance(dtype, StructType):
        field_inputs = (
            part
            for field in dtype
            for part in _hash_inputs(value[field.name], field.dataType)
        )
        return [value.isNull(), *field_inputs]
    if isinstance(dtype, ArrayType):
        hashes = transform(
            value, lambda element: xxhash64(*_hash_inputs(element, dtype.elementType))
        )
        return [coalesce(array_size(value), lit(-1)), hashes]
    if isinstance(dtype, MapType):
        key_inputs = _hash_inputs(map_keys(value), ArrayType(dtype.keyType))
        return [
            *key_inputs,
            *_hash_inputs(map_values(value), ArrayType(dtype.valueType)),
        ]
    return [value.isNull(), value]
