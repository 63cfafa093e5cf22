SELECT id_ips, strftime(fecha_solicitud, '%Y%m')::INT AS month, count(*) AS requests,
    count(valid_wait) AS timed, avg(valid_wait) AS mean_wait,
    list_sort(list(valid_wait))[(count(valid_wait) * 50 + 99) // 100] AS median_wait,
    list_sort(list(valid_wait))[(count(valid_wait) * 90 + 99) // 100] AS p90_wait
FROM timed_requests
LEFT JOIN first_doctors ON cedula = id_medico
GROUP BY ALL
