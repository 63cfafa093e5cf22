SELECT DISTINCT * REPLACE (date::DATE::TIMESTAMP AS date) FROM dim_date
