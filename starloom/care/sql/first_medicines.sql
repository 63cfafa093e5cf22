SELECT DISTINCT ON (codigo) * FROM dim_medicine ORDER BY key_dim_medicamentos
