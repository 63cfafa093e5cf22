SELECT DISTINCT ON (id_servicio_pos) * FROM dim_service ORDER BY key_dim_servicio
