"""Query-based validation of primary key, not-null and foreign key constraints.

File-based tables don't enforce constraints, so each load runs these checks before publishing.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.operators.joins import union_all
from starloom.operators.skew import repartition_by_row_count, measure_key_skew


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint."""


@dataclass(frozen=True)
class KeyConstraint:
    """A primary key constraint, or a not-null constraint if `unique` is False."""

    table: str
    columns: Sequence[str]
    unique: bool = True


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must all exist in a column of the parent table."""

    table: str
    column: str
    parent: str
    parent_column: str


def build_key_report(
    tables: Mapping[str, DataFrame], constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Return one row per constraint with its null count, duplicate key count and pass status.

    `surplus_rows` counts the rows beyond the first for each non-null key. Keys are scanned twice.
    """
    key_counts = _count_rows_per_key(tables, constraints)
    row_count = F.col("size")
    has_null = F.col("has_null")
    requires_unique = _get_constraint_label(
        [constraint.unique for constraint in constraints]
    )
    is_duplicate = requires_unique & ~has_null & (row_count > 1)
    # Add a placeholder row per constraint so that empty tables still appear in the report.
    placeholders = key_counts.sparkSession.range(
        len(constraints), numPartitions=1
    ).toDF("position")
    return (
        key_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            _get_constraint_label(
                [constraint.table for constraint in constraints]
            ).alias("table_name"),
            F.when(requires_unique, "primary_key")
            .otherwise("not_null")
            .alias("constraint_type"),
            _get_constraint_label(
                [",".join(constraint.columns) for constraint in constraints]
            ).alias("column_names"),
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_null, row_count)).alias("null_rows"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            F.sum(F.when(is_duplicate, row_count - 1)).alias("surplus_rows"),
        )
        .drop("position")
        .fillna(0)
        .withColumn("passed", F.col("null_rows") + F.col("surplus_rows") == 0)
    )


def build_orphan_report(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its orphan row count.

    Each table is scanned once, and the child and parent values of all keys are compared in a
    single aggregation. There is no join, and a hot key shuffles only one row per task.
    """
    return (
        _extract_foreign_key_values(tables, foreign_keys)
        .groupBy("position", "number", "text")
        .agg(
            F.count("*").alias("orphan_rows"), F.bool_or("in_parent").alias("in_parent")
        )
        .filter(~F.col("in_parent"))
        .select(
            _get_constraint_label([key.table for key in foreign_keys]).alias(
                "table_name"
            ),
            _get_constraint_label([key.column for key in foreign_keys]).alias(
                "column_name"
            ),
            F.coalesce("text", F.col("number").cast("string")).alias("missing_value"),
            "orphan_rows",
        )
        .filter(F.isnotnull("missing_value"))
    )


def enforce_constraints(
    tables: Mapping[str, DataFrame],
    constraints: Sequence[KeyConstraint],
    foreign_keys: Sequence[ForeignKey],
) -> None:
    """Validate all constraints and raise a ConstraintError listing any that are violated."""
    violations = (
        build_key_report(tables, constraints)
        .filter(~F.col("passed"))
        .select(
            "table_name",
            "column_names",
            "constraint_type",
            F.expr("null_rows + surplus_rows"),
        )
    )
    if foreign_keys:
        orphans = build_orphan_report(tables, foreign_keys).groupBy(
            "table_name", "column_name"
        )
        violations = violations.union(
            orphans.agg(F.lit("foreign_key"), F.sum("orphan_rows"))
        )
    messages = [
        f"{constraint_type} on {table} ({columns}) fails for {count} rows"
        for table, columns, constraint_type, count in violations.collect()
    ]
    if messages:
        raise ConstraintError("; ".join(sorted(messages)))


def _get_constraint_label(labels: list[str] | list[bool]) -> Column:
    """Look up a constraint's label by `position`. Rows carry only this index for cheap grouping."""
    return F.lit(labels)[F.col("position")]


def _count_rows_per_key(
    tables: Mapping[str, DataFrame], constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Return the row count (`size`) and `has_null` flag per constraint `position` and distinct key.

    Keys with the same data types are counted in a single aggregation, even across tables.
    """
    keys_by_schema = defaultdict(list)
    for position, constraint in enumerate(constraints):
        # Not-null constraints only depend on whether a value is null, so reduce it to a flag.
        key_cols = [
            name if constraint.unique else F.when(F.isnotnull(name), True)
            for name in constraint.columns
        ]
        keys_df = tables[constraint.table].select(F.lit(position), *key_cols)
        keys_df = keys_df.toDF(
            "position", *(f"part_{index}" for index in range(len(key_cols)))
        )
        keys_by_schema[tuple(keys_df.dtypes)].append(keys_df)

    def count_keys(keys_df: DataFrame) -> DataFrame:
        has_null = F.greatest(*map(F.isnull, keys_df.columns))
        key_cols = keys_df.drop("position").columns
        skew = measure_key_skew(keys_df, F.struct(*key_cols))
        # Map-side aggregation holds all keys of a file split in memory and only helps hot keys.
        if not skew.lopsided:
            keys_df = repartition_by_row_count(keys_df, key_cols, skew.row_count)
        key_counts = keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias("size"))
        return key_counts.select("position", "size", has_null.alias("has_null"))

    return union_all(
        count_keys(union_all(key_dfs)) for key_dfs in keys_by_schema.values()
    )


def _extract_foreign_key_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Extract the child and parent values of each foreign key, tagged with its list `position`.

    Values are stored in `number` if both columns are integral, and in `text` otherwise.
    """
    structs_by_table = defaultdict(list)
    for position, key in enumerate(foreign_keys):
        sides = {False: (key.table, key.column), True: (key.parent, key.parent_column)}
        data_types = (
            tables[table].schema[column].dataType for table, column in sides.values()
        )
        is_integral = all(
            isinstance(data_type, IntegralType) for data_type in data_types
        )
        for in_parent, (table, column) in sides.items():
            value_struct = F.struct(
                F.lit(position).alias("position"),
                F.lit(in_parent).alias("in_parent"),
                (F.col(column) if is_integral else F.lit(None))
                .cast("bigint")
                .alias("number"),
                (F.lit(None) if is_integral else F.col(column))
                .cast("string")
                .alias("text"),
            )
            structs_by_table[table].append(value_struct)
    return union_all(
        tables[table].select(F.inline(F.array(*structs_by_table[table])))
        for table in structs_by_table
    )
