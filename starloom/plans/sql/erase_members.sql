-- For the members who withdrew before 2024.
WITH erased AS (
    SELECT numero_identificacion FROM latest_records WHERE fecha_retiro < DATE '2024-01-01'
), parents (table_name, id, member) AS (
    SELECT 'dim_persona', key_dim_persona, numero_identificacion FROM dim_person
    UNION ALL SELECT 'dim_demografia', key_dim_demo, numero_identificacion FROM dim_demographics
    UNION ALL SELECT 'dim_diag', key_dim_diag, numero_identificacion FROM dim_diagnosis
    UNION ALL SELECT 'trans_servicio', key_trans_servicio, id_usuario FROM service_transactions
    UNION ALL SELECT 'dim_fecha', key_dim_fecha, NULL FROM dim_calendar
    UNION ALL SELECT 'dim_ips', key_dim_ips, NULL FROM dim_provider
    UNION ALL SELECT 'dim_medico', key_dim_medico, NULL FROM dim_doctor
    UNION ALL SELECT 'dim_servicio', key_dim_servicio, NULL FROM dim_service
    UNION ALL SELECT 'dim_medicamentos', key_dim_medicamentos, NULL FROM dim_medicine
), removed AS (
    SELECT table_name AS parent, id AS pointer FROM parents WHERE member IN (FROM erased)
), facts (table_name, id, personal, others) AS (
    SELECT 'hecho_atencion', key_hecho_atencion,
        [key_dim_persona, key_dim_demo, key_dim_diag, key_trans_servicio],
        [key_fecha_atencion, key_fecha_solicitud, key_dim_medico, key_dim_ips, key_dim_servicio]
    FROM fact_attendance
    UNION ALL
    SELECT 'hecho_retiros', key_hecho_retiros, [key_dim_persona, key_dim_demo], [key_dim_fecha]
    FROM fact_withdrawal
    UNION ALL
    SELECT 'hecho_entrega', key_hecho_entrega, [key_dim_persona, key_dim_demo],
        [key_dim_medicamentos, key_dim_medico, key_dim_fecha]
    FROM fact_delivery
), pointers AS (
    SELECT table_name, id, others, unnest(personal) AS pointer,
        unnest(['dim_persona', 'dim_demografia', 'dim_diag', 'trans_servicio']) AS parent
    FROM facts
), judged (table_name, gone, changed, total) AS (
    SELECT table_name, coalesce(member IN (FROM erased), false), false, id FROM parents
    UNION ALL
    SELECT table_name, false, count(r.pointer) > 0,
        id + coalesce(list_sum(others), 0) + coalesce(sum(p.pointer) FILTER (r.pointer IS NULL), 0)
    FROM pointers p
    LEFT JOIN removed r ON r.parent = p.parent AND r.pointer = p.pointer
    GROUP BY table_name, id, others
)
SELECT table_name, count(*) FILTER (NOT gone) AS row_count, count(*) FILTER (gone) AS removed_rows,
    count(*) FILTER (changed) AS changed_rows,
    coalesce(sum(total) FILTER (NOT gone), 0)::DECIMAL(38, 0) AS key_sum
FROM (SELECT table_name FROM care_refresh)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
