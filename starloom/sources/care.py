"""Operational source tables for the healthcare warehouse."""

from functools import partial

from pyspark.sql import SparkSession

from starloom.sources.declared import Source, Sources, SourceTable

_catalogue_table = partial(
    SourceTable, "public", extract="catalogo_salud", stacked=True
)

MEMBER_RECORDS = SourceTable(
    "public",
    "afiliado",
    """id_registro bigint, numero_identificacion string, tipo_documento string, nombre string,
    fecha_nacimiento string, sexo string, estado_civil string, tipo_discapacidad string,
    tipo_usuario string, grupo_familiar string, nivel_escolaridad string, estracto string,
    proviene_otra_eps string, salario_base string, municipio string, departamento string,
    empresa string, id_ips string, fecha_retiro date, cambio_a_eps string,
    actualizado timestamp_ntz""",
)

CARE_REQUESTS = SourceTable(
    "public",
    "atencion",
    """codigo_servicio string, id_usuario string, id_medico string, fecha_solicitud timestamp_ntz,
    hora_solicitud bigint, fecha_atencion timestamp_ntz, hora_atencion bigint, servicio_pos bigint,
    diagnostico string, codigo_formula bigint,
    entregas array<struct<codigo: int, fecha_entrega: date>>""",
)

CARE_TABLES = (
    MEMBER_RECORDS,
    CARE_REQUESTS,
    _catalogue_table(
        "ips",
        """id_ips string, tipo_ips string, nombre string, direccion string, nivel string,
        municipio string, departamento string""",
    ),
    _catalogue_table(
        "medico",
        """cedula string, nombre string, especialidad string, subespecialidad string,
        licencia string, direccion_consultorio string, id_ips string""",
    ),
    _catalogue_table(
        "servicio", "id_servicio_pos bigint, descripcion string, costo int"
    ),
    _catalogue_table(
        "medicamento",
        """codigo int, nombre string, forma string, presentacion string, laboratorio string,
        precio double, tipo string""",
    ),
    _catalogue_table("festivo", "fecha date, nombre string"),
)


def open_care_sources(spark: SparkSession, source: Source) -> Sources:
    """Open the healthcare tables from an extract directory, a store or a mapping of DataFrames."""
    return (
        source if isinstance(source, Sources) else Sources(spark, CARE_TABLES, source)
    )
