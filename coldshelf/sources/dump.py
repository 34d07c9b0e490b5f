r"""Read and write table dumps as UTF-8 CSV with a header.

As in common database exports, `\N` represents null, and backslashes, line breaks and NUL in
strings are escaped as `\\`, `\n`, `\r` and `\0`. This keeps null distinct from any string and each
record on one line, so files of any size are splittable. Fields containing a comma or a quote are
quoted, with embedded quotes doubled. Binary values are hex-encoded, and nested values are JSON.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    from_json,
    lit,
    replace,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from coldshelf.functions.rows import quoted

REASON_COLUMN = "reason"

_NULL = r"\N"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_CORRUPT_RECORD_COLUMN = "_malformed_record"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": _NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _serialize_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, AtomicType) and not isinstance(data_type, StringType):
        return value.cast("string")
    text = value if isinstance(data_type, StringType) else to_json(value)
    text = replace(text, lit("\\"), lit("\\\\"))
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    # Split on escaped backslashes first so they are not parsed as the start of an escape sequence.
    unescaped = array_join(transform(split(field, r"\\\\"), unescape_segment), "\\")
    return when(field.contains("\\"), unescaped).otherwise(field)


def _deserialize_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return unhex(field)
    if isinstance(data_type, StringType):
        return _unescape(field)
    if isinstance(data_type, AtomicType):
        return field.try_cast(data_type)
    return from_json(_unescape(field), data_type)


def write_dump(df: DataFrame, path: str | os.PathLike) -> None:
    """Write a DataFrame as a CSV dump in a new directory, with one file per task."""
    fields = (
        _serialize_field(col(quoted(f.name)), f.dataType).alias(f.name)
        for f in df.schema
    )
    df.select(*fields).write.options(**_CSV_OPTIONS).csv(os.fspath(path))


def read_dump(
    spark: SparkSession, path: str | os.PathLike, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read a dump, returning valid rows typed by `schema` and rejected rows as `record` and `reason`.

    A record is rejected if it has the wrong number of fields or a field that cannot be parsed as
    its column's type, such as a zero date. The read fails if the header does not match the schema.
    """
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    reader = spark.read.schema(raw_schema).options(**_CSV_OPTIONS)
    raw_df = reader.csv(
        os.fspath(path),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    raw_fields = {name: col(quoted(name)) for name in schema.names}
    parsed_fields = {
        name: _deserialize_field(field, schema[name].dataType)
        for name, field in raw_fields.items()
    }
    reject_reason = coalesce(
        when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), lit("wrong number of fields")),
        *(
            when(
                raw_fields[name].isNotNull() & parsed_fields[name].isNull(),
                lit(f"invalid {name}"),
            )
            for name in schema.names
            if not isinstance(schema[name].dataType, StringType)
        ),
    )
    valid_df = raw_df.filter(reject_reason.isNull()).select(
        *(parsed_fields[name].alias(name) for name in parsed_fields)
    )
    record = coalesce(
        _CORRUPT_RECORD_COLUMN, to_json(struct(*raw_fields.values()))
    ).alias("record")
    return valid_df, raw_df.filter(reject_reason.isNotNull()).select(
        record, reject_reason.alias(REASON_COLUMN)
    )
