"""Erase members from the healthcare warehouse, preserving referential integrity and fact totals."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.layouts import (
    ALL_TABLES,
    DEMOGRAPHICS,
    DIAGNOSIS,
    FACTS,
    PERSON,
    TRANSACTIONS,
)
from starloom.care.records import MEMBER_ID, latest_records
from starloom.operators.joins import lookup, union_all
from starloom.operators.layouts import TableSchema, enforce_layouts
from starloom.plans.care_append import create_care_staged_append
from starloom.runtime import cached, checkpoint, run_concurrently
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source, Tables
from starloom.sources.stores import TableStore, Target, open_target

# Tables in which each row holds personal data of a single member.
_PERSONAL_DATA_TABLES = (PERSON, DEMOGRAPHICS, DIAGNOSIS, TRANSACTIONS)


def erase_members(
    spark: SparkSession, source: Source, target: Target, withdrawn_before: date
) -> DataFrame:
    """Erase the members whose latest record has a withdrawal date before `withdrawn_before`.

    Fact rows and measures are preserved. Foreign keys to deleted rows are set to null first, so
    referential integrity holds at every step and an interrupted job can be rerun. Only changed
    tables are written. Sources are not modified, so a later load restores members still in them.

    Returns each table's row count, deleted and updated row counts, and key checksum.
    """
    care = open_care_sources(spark, source)
    store = open_target(spark, target)
    table_names = [layout.name for layout in ALL_TABLES]
    create_care_staged_append(store).finish()
    for name in table_names:
        store.recover(name)
    stored = store.read_all(table_names)
    members = latest_records(care["afiliado"], [MEMBER_ID, "fecha_retiro"])
    members_to_erase = checkpoint(
        members.filter(F.col("fecha_retiro") < F.lit(withdrawn_before))
    )

    def get_keys_to_delete(layout: TableSchema) -> DataFrame:
        member_column = "id_usuario" if layout is TRANSACTIONS else MEMBER_ID
        matched_df = lookup(
            stored[layout.name],
            members_to_erase,
            {member_column: MEMBER_ID},
            "left_semi",
        )
        return checkpoint(matched_df.select(layout.key))

    def run_per_table(layouts: Sequence[TableSchema], step: Callable) -> dict:
        return run_concurrently(
            spark, {layout.name: partial(step, layout) for layout in layouts}
        )

    keys_to_delete = run_per_table(_PERSONAL_DATA_TABLES, get_keys_to_delete)
    updated_counts = run_per_table(
        FACTS, partial(_nullify_foreign_keys, store, stored, keys_to_delete)
    )
    deleted_counts = run_per_table(
        _PERSONAL_DATA_TABLES, partial(_delete_rows, store, stored, keys_to_delete)
    )

    stored = store.read_all(table_names)
    enforce_layouts(stored, ALL_TABLES)
    return union_all(
        _build_erasure_summary(
            name, df, deleted_counts.get(name, 0), updated_counts.get(name, 0)
        )
        for name, df in stored.items()
    )


def _nullify_foreign_keys(
    store: TableStore, stored: Tables, doomed: Tables, fact: TableSchema
) -> int:
    df = stored[fact.name].withColumn("cleared", F.lit(False))
    for column, parent in fact.parents.items():
        if parent in doomed:
            keys_to_delete = doomed[parent].toDF(column).withColumn("gone", F.lit(True))
            is_retained = F.isnull("gone")
            updates = {
                column: F.when(is_retained, F.col(column)),
                "cleared": F.col("cleared") | ~is_retained,
            }
            df = lookup(df, keys_to_delete, [column]).withColumns(updates).drop("gone")
    with cached(df):
        if updated_count := df.filter("cleared").count():
            store.rewrite(fact.name, df.drop("cleared"))
    return updated_count


def _delete_rows(
    store: TableStore, stored: Tables, doomed: Tables, layout: TableSchema
) -> int:
    if deleted_count := doomed[layout.name].count():
        retained_df = lookup(
            stored[layout.name], doomed[layout.name], [layout.key], "left_anti"
        )
        store.rewrite(layout.name, retained_df)
    return deleted_count


def _build_erasure_summary(
    table: str, df: DataFrame, deleted_count: int, updated_count: int
) -> DataFrame:
    key_columns = (
        F.col(name).cast("decimal(38,0)")
        for name in df.columns
        if name.startswith("key_")
    )
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(deleted_count).cast("long").alias("removed_rows"),
        F.lit(updated_count).cast("long").alias("changed_rows"),
        sum(F.coalesce(F.sum(key), F.lit(0)) for key in key_columns).alias("key_sum"),
    )
