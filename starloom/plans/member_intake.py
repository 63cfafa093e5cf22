"""Cast raw member records to a schema, storing valid records and quarantining invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.layouts import TableSchema, screen
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source
from starloom.sources.stores import TableStore, Target, open_target

TYPED_MEMBERS = TableSchema(
    "afiliado_tipado",
    """id_registro bigint, numero_identificacion string, tipo_usuario string,
    fecha_nacimiento date, estracto int, salario_base bigint""",
    required=("numero_identificacion", "tipo_usuario"),
)


def load_with_quarantine(
    records: DataFrame, schema: TableSchema, store: TableStore
) -> DataFrame:
    """Write records that conform to `schema` to its table, and the rest to `<name>_quarantine`.

    The quarantine table keeps every raw value alongside `failed_columns`. Returns all stored
    records cast to the schema, with `failed_columns` null for valid records.
    """
    validated_df = screen(records, schema)
    is_valid = F.isnull("failed_columns")
    tables = {
        schema.name: validated_df.filter(is_valid).select("typed.*"),
        f"{schema.name}_quarantine": validated_df.filter(~is_valid).drop("typed"),
    }
    store.replace_all(tables)
    valid_df, quarantined_df = store.read_all(tables).values()
    invalid_df = screen(quarantined_df, schema).select("typed.*", "failed_columns")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def conform_member_records(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Cast birth date, income band and base salary, and require a member ID and user type."""
    records = open_care_sources(spark, source)["afiliado"]
    return load_with_quarantine(records, TYPED_MEMBERS, open_target(spark, target))
