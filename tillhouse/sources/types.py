"""Map source database column types to Spark SQL types."""

import re
from collections.abc import Mapping

# MySQL and SQL Server type names, without length specifiers, grouped by target Spark type.
SOURCE_TYPES = {
    "boolean": ("bit", "bool", "boolean"),
    "int": ("tinyint", "smallint", "mediumint", "int", "integer", "year"),
    "bigint": ("bigint",),
    "double": ("float", "real", "double"),
    "string": (
        "char",
        "varchar",
        "nchar",
        "nvarchar",
        "text",
        "mediumtext",
        "longtext",
        "enum",
        "set",
        "time",
        "json",
    ),
    "date": ("date",),
    "timestamp_ntz": ("datetime", "datetime2", "timestamp"),
    "binary": ("blob", "mediumblob", "varbinary"),
}

# Unsigned integer types that must be widened to avoid overflowing the signed type.
WIDENED_IF_UNSIGNED = {"int": "bigint", "integer": "bigint", "bigint": "decimal(20,0)"}

_DECLARATION = re.compile(
    r"(?P<name>\w+)\s*(?:\((?P<size>.*)\))?\s*(?P<unsigned>unsigned)?"
)


def to_spark_type(source_type: str) -> str:
    """The Spark type for a declaration such as ``SMALLINT UNSIGNED``, ``DECIMAL(4,2)`` or ``ENUM('G','PG')``."""
    if parsed := _DECLARATION.fullmatch(source_type.strip().lower()):
        name, size = parsed["name"], parsed["size"]
        if name in ("decimal", "numeric"):
            return f"decimal({size or 10})"
        if (name, size) == ("tinyint", "1"):
            return "boolean"
        if parsed["unsigned"] and name in WIDENED_IF_UNSIGNED:
            return WIDENED_IF_UNSIGNED[name]
        for spark_type, names in SOURCE_TYPES.items():
            if name in names:
                return spark_type
    raise ValueError(f"no warehouse type for {source_type!r}")


def to_spark_schema(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to source types."""
    return ", ".join(
        f"`{name}` {to_spark_type(source_type)}"
        for name, source_type in columns.items()
    )
