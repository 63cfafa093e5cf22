SELECT 'dim_fecha' AS table_name, count(*) AS row_count FROM dim_calendar
UNION ALL SELECT 'dim_ips', count(*) FROM dim_provider
UNION ALL SELECT 'dim_medico', count(*) FROM dim_doctor
UNION ALL SELECT 'dim_persona', count(*) FROM dim_person
UNION ALL SELECT 'dim_servicio', count(*) FROM dim_service
UNION ALL SELECT 'dim_demografia', count(*) FROM dim_demographics
UNION ALL SELECT 'dim_diag', count(*) FROM dim_diagnosis
UNION ALL SELECT 'dim_medicamentos', count(*) FROM dim_medicine
UNION ALL SELECT 'trans_servicio', count(*) FROM service_transactions
UNION ALL SELECT 'hecho_atencion', count(*) FROM fact_attendance
UNION ALL SELECT 'hecho_retiros', count(*) FROM fact_withdrawal
UNION ALL SELECT 'hecho_entrega', count(*) FROM fact_delivery
