SELECT DISTINCT ON (cedula) * FROM dim_doctor ORDER BY key_dim_medico
