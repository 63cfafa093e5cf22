"""Schemas for the twelve healthcare warehouse tables, including keys and required columns."""

from datetime import date

from starloom.operators.layouts import TableSchema

# Used when the caller passes no load date. Ages are calculated as of this date.
DEFAULT_LOAD_DATE = date(2025, 1, 15)

CALENDAR = TableSchema(
    "dim_fecha",
    """key_dim_fecha bigint, date timestamp_ntz, year int, month int, day int, weekday int,
    quarter int, day_of_year int, day_of_month int, month_str string, day_str string,
    date_str string, is_holiday boolean, holiday string, saved date, weekend boolean""",
)

PROVIDER = TableSchema(
    "dim_ips",
    """key_dim_ips bigint, id_ips string, tipo_ips string, nombre string, direccion string,
    nivel string, municipio string, departamento string, saved date""",
)

DOCTOR = TableSchema(
    "dim_medico",
    """key_dim_medico bigint, cedula string, nombre string, especialidad string,
    subespecialidad string, licencia string, direccion_consultorio string, id_ips string,
    saved date""",
)

PERSON = TableSchema(
    "dim_persona",
    """key_dim_persona bigint, tipo_documento string, numero_identificacion string, nombre string,
    fecha_nacimiento timestamp_ntz, sexo string, estado_civil string, tipo_discapacidad string,
    tipo_usuario string, grupo_familiar string, saved date""",
)

SERVICE = TableSchema(
    "dim_servicio",
    "key_dim_servicio bigint, id_servicio_pos bigint, descripcion string, costo int, saved date",
)

DEMOGRAPHICS = TableSchema(
    "dim_demografia",
    """key_dim_demo bigint, numero_identificacion string, fecha_nacimiento string, sexo string,
    edad int, estado_civil string, tipo_discapacidad string, tipo_usuario string,
    nivel_escolaridad string, estracto string, proviene_otra_eps string, salario_base string,
    municipio string, departamento string, empresa string, id_ips string""",
    required=("numero_identificacion", "tipo_usuario"),
)

DIAGNOSIS = TableSchema(
    "dim_diag",
    "key_dim_diag bigint, numero_identificacion string, diagnostico string, fecha_diagnostico date",
)

MEDICINE = TableSchema(
    "dim_medicamentos",
    """key_dim_medicamentos bigint, codigo int, nombre string, forma string, presentacion string,
    laboratorio string, precio double, tipo string""",
)

TRANSACTIONS = TableSchema(
    "trans_servicio",
    """key_trans_servicio bigint, codigo_servicio string, id_usuario string, id_medico string,
    fecha_solicitud timestamp_ntz, hora_solicitud bigint, fecha_atencion timestamp_ntz,
    hora_atencion bigint, servicio_pos bigint, fecha_hora_atencion timestamp_ntz,
    fecha_hora_solicitud timestamp_ntz, saved date""",
)

ATTENDANCE = TableSchema(
    "hecho_atencion",
    """key_hecho_atencion bigint, key_trans_servicio bigint, key_dim_diag bigint,
    key_dim_demo bigint, key_fecha_atencion bigint, key_fecha_solicitud bigint,
    key_dim_persona bigint, key_dim_medico bigint, key_dim_ips bigint, key_dim_servicio bigint,
    tiempo_espera_dias bigint, tiempo_espera_minutos int, tiempo_espera_horas int,
    tiempo_espera_segundos int, costo int, saved date""",
    parents={
        "key_trans_servicio": TRANSACTIONS.name,
        "key_dim_diag": DIAGNOSIS.name,
        "key_dim_demo": DEMOGRAPHICS.name,
        "key_fecha_atencion": CALENDAR.name,
        "key_fecha_solicitud": CALENDAR.name,
        "key_dim_persona": PERSON.name,
        "key_dim_medico": DOCTOR.name,
        "key_dim_ips": PROVIDER.name,
        "key_dim_servicio": SERVICE.name,
    },
)

WITHDRAWAL = TableSchema(
    "hecho_retiros",
    """key_hecho_retiros bigint, retirado boolean, cambio_a_eps string, key_dim_persona bigint,
    key_dim_demo bigint, key_dim_fecha bigint""",
    parents={
        "key_dim_persona": PERSON.name,
        "key_dim_demo": DEMOGRAPHICS.name,
        "key_dim_fecha": CALENDAR.name,
    },
)

DELIVERY = TableSchema(
    "hecho_entrega",
    """key_hecho_entrega bigint, codigo_formula bigint, key_dim_demo bigint,
    key_dim_medicamentos bigint, key_dim_persona bigint, key_dim_medico bigint,
    key_dim_fecha bigint, precio double""",
    parents={
        "key_dim_demo": DEMOGRAPHICS.name,
        "key_dim_medicamentos": MEDICINE.name,
        "key_dim_persona": PERSON.name,
        "key_dim_medico": DOCTOR.name,
        "key_dim_fecha": CALENDAR.name,
    },
)

DIMENSIONS = (
    CALENDAR,
    PROVIDER,
    DOCTOR,
    PERSON,
    SERVICE,
    DEMOGRAPHICS,
    DIAGNOSIS,
    MEDICINE,
)
FACTS = (ATTENDANCE, WITHDRAWAL, DELIVERY)
ALL_TABLES = (*DIMENSIONS, TRANSACTIONS, *FACTS)
