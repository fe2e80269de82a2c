"""Read Parquet files and cast the exported column types to the table's declared schema."""

import sys
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.parquet import FileMetaData
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader

from basketwise.functions.parallel import register_pickle_by_value
from basketwise.functions.times import from_nanoseconds, parse_timestamp
from basketwise.sources.schemas import (
    COLUMNS,
    OPTIONAL_COLUMNS,
    SchemaMismatch,
    schema_of,
)

register_pickle_by_value(sys.modules[__name__])

_NANOSECONDS = "timestamp_ns"
_TIME_TYPES = ("timestamp_ntz", "date", "string", _NANOSECONDS)
# Spark types for unsigned integers, keyed by bit width.
_UNSIGNED_TYPES = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}
_INTEGER_TYPES = ("tinyint", *_UNSIGNED_TYPES.values())


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_dictionary(arrow_type):
        return _type_name(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return _NANOSECONDS if arrow_type.unit == "ns" else "timestamp_ntz"
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TYPES[arrow_type.bit_width]
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)


def stored_types(footer: FileMetaData) -> dict[str, str]:
    """Return a mapping of column name to type from a Parquet footer."""
    # Spark reads legacy INT96 timestamps natively, though Arrow reports them as nanoseconds.
    int96_overrides = {
        leaf.path: "timestamp_ntz"
        for leaf in footer.schema
        if leaf.physical_type == "INT96"
    }
    arrow_schema = footer.schema.to_arrow_schema()
    return {
        field.name: _type_name(field.type) for field in arrow_schema
    } | int96_overrides


def _is_compatible_type(name: str, stored_type: str, declared_type: str) -> bool:
    if name == "created_date":
        return stored_type in _TIME_TYPES
    if declared_type == "double":
        return stored_type in (
            *_INTEGER_TYPES,
            "float",
            "double",
        ) or stored_type.startswith("decimal")
    return (
        stored_type in _INTEGER_TYPES
        if declared_type in _INTEGER_TYPES
        else stored_type == declared_type
    )


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file, folder or glob at ``path`` containing ``table``, with its ``stored`` types.

    Raises ``SchemaMismatch`` if the types are incompatible with the declared schema. Numbers are
    cast to the nearest value of the declared type. Time columns accept strings (null if
    unparseable), dates (read as midnight), or timestamps of any precision (truncated to
    microseconds). Timezone-aware timestamps are read as UTC.
    """

    table: str
    path: str
    stored: Mapping[str, str]

    def __post_init__(self) -> None:
        missing_optional = set(OPTIONAL_COLUMNS.get(self.table, [])) - set(self.stored)
        errors = [
            f"{name} should be {dtype} but is {self.stored.get(name, 'missing')}"
            for name, dtype in COLUMNS[self.table].items()
            if name not in missing_optional
            and not _is_compatible_type(name, self.stored.get(name, ""), dtype)
        ]
        if errors:
            raise SchemaMismatch(
                f"{self.path} does not match {self.table}: {'; '.join(errors)}"
            )

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the source as a batch or streaming DataFrame with the declared schema."""
        declared_types = COLUMNS[self.table]
        columns_to_cast = {
            name: dtype
            for name, dtype in self.stored.items()
            if declared_types.get(name, dtype) != dtype
        }
        type_overrides = {
            name: dtype.replace(_NANOSECONDS, "bigint")
            for name, dtype in columns_to_cast.items()
        }
        df = reader.schema(schema_of(self.table, **type_overrides)).parquet(self.path)
        return (
            df.withColumns({name: self._converted(name) for name in columns_to_cast})
            if columns_to_cast
            else df
        )

    def _converted(self, name: str) -> Column:
        column = F.col(name)
        stored_type = self.stored[name]
        if stored_type == "string":
            return parse_timestamp(column)
        if stored_type == _NANOSECONDS:
            return from_nanoseconds(column)
        if stored_type.startswith("decimal"):
            # Cast via string, since Java may round twice when applying a decimal's scale.
            column = column.cast("string")
        return column.cast(
            "timestamp_ntz" if stored_type in _TIME_TYPES else COLUMNS[self.table][name]
        )
