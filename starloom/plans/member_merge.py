"""Upsert changes into the member dimension while keeping its surrogate keys stable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.care.records import MEMBER_ID, RECORD_ORDER, latest_records
from starloom.functions.amounts import integer_divide
from starloom.operators.keys import with_serial_key
from starloom.operators.layouts import TableSchema, conform
from starloom.runtime import checkpoint
from starloom.sources.merging import upsert
from starloom.sources.stores import ParquetStore

MEMBERS = TableSchema(
    "dim_persona_actual",
    """key_dim_persona bigint, numero_identificacion string, id_registro bigint, nombre string,
    estado_civil string, tipo_usuario string, id_ips string, outcome string,
    actualizado timestamp_ntz, key_block int""",
)

_BLOCK = "key_block"
_ATTRIBUTE_COLUMNS = ("nombre", "estado_civil", "tipo_usuario", "id_ips")


@dataclass(frozen=True)
class MemberDimension:
    """A type 1 slowly changing dimension with one row per member, overwritten in place.

    `outcome` records the result of the last merge that applied a newer record to the row:
    'inserted', 'updated', or 'unchanged' if the attributes are still the same.

    The table is partitioned into blocks of `block_size` consecutive keys. A merge rewrites only
    the partitions with updated members, plus the last partition if there are inserts.
    """

    store: ParquetStore
    block_size: int = 1_000_000

    def load(self, records: DataFrame) -> None:
        """Overwrite the table with each member's latest record, with keys from 1 in ID order."""
        members = _get_latest_member_records(records).withColumn(
            "outcome", F.lit("unchanged")
        )
        self.store.write(MEMBERS.name, self._keyed(members), partition_by=_BLOCK)

    def merge(self, records: DataFrame) -> None:
        """Upsert records that are new or newer than the stored version, and ignore all others.

        Existing members keep their keys; new ones get keys above the current maximum, in ID order.
        """
        self.store.recover(MEMBERS.name)
        existing_df = self.store.read(MEMBERS.name, MEMBERS.schema)
        version = F.struct(*RECORD_ORDER)
        attributes = F.struct(*_ATTRIBUTE_COLUMNS)
        state_columns = version.alias("stored_version"), attributes.alias(
            "stored_values"
        )
        existing_state = existing_df.select(
            MEMBER_ID, MEMBERS.key, _BLOCK, *state_columns
        )
        is_new = F.isnull(MEMBERS.key)
        outcome = (
            F.when(is_new, "inserted")
            .when(attributes.eqNullSafe(F.col("stored_values")), "unchanged")
            .otherwise("updated")
        )
        changes = checkpoint(
            _get_latest_member_records(records)
            .join(existing_state, MEMBER_ID, "left")
            .filter(is_new | (version > F.col("stored_version")))
            .withColumn("outcome", outcome)
            .transform(conform, MEMBERS)
        )
        if changes.isEmpty():
            return
        inserts = self._keyed(changes.filter(is_new).drop(MEMBERS.key), existing_df)
        upserts = changes.filter(~is_new).unionByName(inserts)
        upsert(self.store, MEMBERS.name, upserts, [MEMBERS.key], _BLOCK)

    def read(self) -> DataFrame:
        """Read the dimension without its update timestamp and partition column."""
        return self.store.read(MEMBERS.name, MEMBERS.schema).drop("actualizado", _BLOCK)

    def _keyed(
        self, members: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        keyed_df = with_serial_key(members, MEMBERS.key, [MEMBER_ID], existing_df)
        block = integer_divide(F.col(MEMBERS.key) - 1, self.block_size)
        return conform(keyed_df.withColumn(_BLOCK, block), MEMBERS)


def _get_latest_member_records(records: DataFrame) -> DataFrame:
    return latest_records(records, [MEMBER_ID, *RECORD_ORDER, *_ATTRIBUTE_COLUMNS])
