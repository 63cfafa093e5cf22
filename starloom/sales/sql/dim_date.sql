SELECT DISTINCT * EXCLUDE (role) FROM dim_date_by_role
