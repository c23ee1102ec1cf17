"""Declarative definitions of tables and table sets, so that the same loader works for any warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    StructField,
    StructType,
)

from loadbay.errors import InvalidRequestError


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table to load.

    ``schema`` is optional for self-describing formats. A table with a ``partition_key`` is treated as
    a fact table and stored with one partition directory per value of that column.

    ``key`` lists the primary key columns, and ``references`` maps each foreign key column to the table
    whose single-column primary key it references. Neither is enforced on load; checks and merges use them.
    """

    name: str
    schema: StructType | None = None
    partition_key: str | None = None
    key: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if not self.name or "/" in self.name or self.name.startswith((".", "_")):
            raise InvalidRequestError(f"{self.name!r} cannot name a table's folder")
        for column in (*self.partition_by, *self.key, *self.references):
            if self.schema is not None and column not in self.schema.names:
                raise InvalidRequestError(f"table {self.name} has no column {column!r}")

    @property
    def partition_by(self) -> tuple[str, ...]:
        return (self.partition_key,) if self.partition_key else ()

    def with_doubles(self) -> TableSpec:
        """Return this spec with every decimal type in its schema replaced by a double."""
        return (
            self
            if self.schema is None
            else replace(self, schema=decimals_as_doubles(self.schema))
        )


@dataclass(frozen=True)
class TableSet:
    """Tables that are loaded together, in load order."""

    name: str
    tables: tuple[TableSpec, ...]

    @classmethod
    def from_definition(cls, name: str, definition: Mapping[str, Mapping]) -> TableSet:
        """Build a table set from a mapping of table names to their configs.

        Each config accepts ``columns`` (a DDL string), ``partition_key``, ``key`` and ``references``,
        all optional. Parsing DDL requires an active Spark session.
        """
        tables = []
        for table_name, config in definition.items():
            schema = (
                StructType.fromDDL(config["columns"]) if "columns" in config else None
            )
            primary_key = tuple(config.get("key", ()))
            foreign_keys = config.get("references", {})
            tables.append(
                TableSpec(
                    table_name,
                    schema,
                    config.get("partition_key"),
                    primary_key,
                    foreign_keys,
                )
            )
        return cls(name, tuple(tables))

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    def __iter__(self) -> Iterator[TableSpec]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def __getitem__(self, name: str) -> TableSpec:
        for table in self.tables:
            if table.name == name:
                return table
        raise InvalidRequestError(
            f"the {self.name} set has no table {name!r}; it has: {', '.join(self.names)}"
        )

    def select(self, names: Iterable[str]) -> TableSet:
        """Return the named tables in the given order. Duplicate names are ignored; unknown names raise an error."""
        return replace(self, tables=tuple(self[name] for name in dict.fromkeys(names)))


def decimals_as_doubles(data_type: DataType) -> DataType:
    """Recursively replace decimal types with doubles, including in struct fields, array elements and map values."""
    match data_type:
        case DecimalType():
            return DoubleType()
        case ArrayType():
            return ArrayType(
                decimals_as_doubles(data_type.elementType), data_type.containsNull
            )
        case MapType():
            return MapType(
                data_type.keyType,
                decimals_as_doubles(data_type.valueType),
                data_type.valueContainsNull,
            )
        case StructType():
            return StructType(
                [
                    StructField(
                        f.name, decimals_as_doubles(f.dataType), f.nullable, f.metadata
                    )
                    for f in data_type
                ]
            )
    return data_type
