"""Declare table schemas, and conform and validate rows against them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from starloom.functions.parsing import parse_date, parse_integer
from starloom.operators.constraints import (
    ForeignKey,
    KeyConstraint,
    enforce_constraints,
)

LOAD_DATE_COLUMN = "saved"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@dataclass(frozen=True)
class TableSchema:
    """A target table's columns as DDL, with the primary key first, and its other constraints.

    `parents` maps each foreign key column to the table whose primary key it references.
    """

    name: str
    columns: str
    required: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        """The columns other than the primary key and the load date."""
        return [name for name in self.schema.names[1:] if name != LOAD_DATE_COLUMN]


def require_columns(rows: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Raise a SchemaError naming the table and the missing columns if any `columns` are absent."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise SchemaError(f"{table} lacks the column {', '.join(missing)}")


def conform(
    rows: DataFrame, layout: TableSchema, load_date: date | None = None
) -> DataFrame:
    """Select, reorder and cast trusted data to a schema, adding the load date where declared."""
    if load_date is not None:
        rows = rows.withColumn(LOAD_DATE_COLUMN, F.lit(load_date))
    require_columns(rows, layout.name, layout.schema.names)
    return rows.to(layout.schema)


def screen(rows: DataFrame, layout: TableSchema) -> DataFrame:
    """Validate raw rows against a schema without failing the job on invalid values.

    Adds `typed`, a struct of the schema's columns with null for blank or unparseable strings, and
    `failed_columns`, which lists columns with invalid or missing required values, or is null.
    """
    require_columns(rows, layout.name, layout.schema.names)
    typed_cols, failures = [], {}
    for column in layout.schema:
        value, is_present = _parse_column(rows.schema[column.name], column.dataType)
        typed_cols.append(value.alias(column.name))
        failures[column.name] = value.isNull() & (
            is_present | F.lit(column.name in layout.required)
        )
    failed_cols = F.concat_ws(
        ",", *(F.when(failures[name], name) for name in sorted(failures))
    )
    return rows.withColumns(
        {
            "typed": F.struct(*typed_cols),
            "failed_columns": F.nullif(failed_cols, F.lit("")),
        }
    )


def enforce_layouts(
    tables: Mapping[str, DataFrame], layouts: Sequence[TableSchema]
) -> None:
    """Raise a ConstraintError if any table violates a constraint declared in its schema."""
    primary_keys = {layout.name: layout.key for layout in layouts}
    constraints = [KeyConstraint(table, [key]) for table, key in primary_keys.items()]
    constraints += [
        KeyConstraint(layout.name, layout.required, unique=False)
        for layout in layouts
        if layout.required
    ]
    foreign_keys = [
        ForeignKey(layout.name, column, parent, primary_keys[parent])
        for layout in layouts
        for column, parent in layout.parents.items()
    ]
    enforce_constraints(tables, constraints, foreign_keys)


def _parse_column(
    source_field: StructField, target_type: DataType
) -> tuple[Column, Column]:
    """Return the column cast to `target_type` (null on failure) and whether it had a value."""
    value = F.col(source_field.name)
    if source_field.dataType == target_type or not isinstance(
        source_field.dataType, StringType
    ):
        return value.try_cast(target_type), value.isNotNull()
    is_present = F.trim(value) != ""
    if isinstance(target_type, DateType):
        return parse_date(value), is_present
    if isinstance(target_type, IntegralType):
        return parse_integer(value, target_type), is_present
    return value.try_cast(target_type), is_present
