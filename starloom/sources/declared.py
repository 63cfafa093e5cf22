"""Source tables accessed by logical name, with schema validation on first use."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from starloom.operators.layouts import SchemaError, require_columns
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.jdbc import JdbcStore
from starloom.sources.stores import TableStore

Tables = Mapping[str, DataFrame]
Source = str | TableStore | Tables

# Types in the same family are compatible, so casts between them are allowed.
_TYPE_FAMILIES = (
    (IntegralType, DecimalType),
    (FloatType, DoubleType),
    (DateType, TimestampNTZType),
    (StringType, CharType, VarcharType),
)


@dataclass(frozen=True)
class SourceTable:
    """Defines a source table's location and expected schema.

    The table is read from `schema_name`.`database_table` in a database, or `extract`.parquet in
    an extract directory; `database_table` and `extract` default to `name`. A `stacked` extract
    holds several tables, with source_table as the discriminator column. `extract_names` maps
    extract column names to declared names. `optional` columns are selected only if present.
    """

    schema_name: str
    name: str
    columns: str
    optional: Sequence[str] = ()
    extract: str | None = None
    stacked: bool = False
    extract_names: Mapping[str, str] = field(default_factory=dict)
    database_table: str | None = None

    @property
    def extract_name(self) -> str:
        """The name of the extract that contains this table."""
        return self.extract or self.name

    def fit(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the declared schema using only lossless casts.

        Raises a SchemaError naming the table and column if a required column is missing or a
        column has an incompatible type.
        """
        missing = set(self.optional) - set(df.columns)
        expected_fields = [
            f for f in StructType.fromDDL(self.columns) if f.name not in missing
        ]
        require_columns(df, self.name, [f.name for f in expected_fields])
        return df.select(
            *(self._typed(df.schema[f.name], f.dataType) for f in expected_fields)
        )

    def _typed(self, actual: StructField, expected_type: DataType) -> Column | str:
        if actual.dataType.simpleString() == expected_type.simpleString():
            return actual.name
        error_prefix = (
            f"{self.name}.{actual.name} must be {expected_type.simpleString()}"
        )
        family = next(
            (types for types in _TYPE_FAMILIES if isinstance(expected_type, types)), ()
        )
        if not isinstance(actual.dataType, family):
            raise SchemaError(f"{error_prefix}, not {actual.dataType.simpleString()}")
        value = F.col(actual.name)
        cast_value = value.try_cast(expected_type)
        error = F.raise_error(f"{error_prefix}, which can't hold one of its values")
        return (
            F.when(cast_value.eqNullSafe(value), cast_value)
            .otherwise(error)
            .alias(actual.name)
        )


class Sources(Mapping[str, DataFrame]):
    """Mapping of declared table names to DataFrames, each opened lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        declared_tables: Sequence[SourceTable],
        source: Source,
        *,
        copy_tables: bool = False,
    ):
        self._spark = spark
        self._declared = {table.name: table for table in declared_tables}
        self._source = source
        self._copy_tables = copy_tables
        self._table = _memoize_by_name(self._open_table)
        self._extract = _memoize_by_name(
            lambda name: spark.read.parquet(f"{source}/{name}.parquet")
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._declared)

    def __len__(self) -> int:
        return len(self._declared)

    def check(self, names: Iterable[str]) -> None:
        """Open and validate the named tables concurrently so that a job fails fast on bad input."""
        run_concurrently(
            self._spark, {name: partial(self._table, name) for name in names}
        )

    def pinned(self) -> "Sources":
        """Return sources where each table is an immutable snapshot once opened.

        File sources already behave this way. JDBC tables are checkpointed to the shared directory,
        so each is read only once and all downstream queries see the same rows.
        """
        if self._copy_tables or not isinstance(self._source, JdbcStore):
            return self
        return Sources(
            self._spark, list(self._declared.values()), self._source, copy_tables=True
        )

    def _open_table(self, name: str) -> DataFrame:
        table = self._declared[name]
        df = table.fit(self._find(table))
        return checkpoint(df) if self._copy_tables else df

    def _find(self, table: SourceTable) -> DataFrame:
        source = self._source
        if isinstance(source, Mapping):
            return source[table.name]
        if isinstance(source, JdbcStore):
            return source.in_schema(table.schema_name).read(
                table.database_table or table.name
            )
        if isinstance(source, TableStore):
            return source.read(table.name)
        df = self._extract(table.extract_name)
        if table.stacked:
            require_columns(df, table.extract_name, ["source_table"])
            df = df.filter(F.col("source_table") == table.name)
        return (
            df.withColumnsRenamed(dict(table.extract_names))
            if table.extract_names
            else df
        )


def _memoize_by_name(loader: Callable[[str], DataFrame]) -> Callable[[str], DataFrame]:
    """Memoize `loader`. Concurrent calls with the same name block until the first completes."""
    locks = defaultdict(Lock)
    cached_loader = cache(loader)

    def get_or_load(name: str) -> DataFrame:
        with locks[name]:
            return cached_loader(name)

    return get_or_load
