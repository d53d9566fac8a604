SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY error_count DESC, service, message)::INT AS row_no,
       service, message, error_count
FROM (
    SELECT date_trunc('hour', "timestamp") AS hour_start, service, message, count(*) AS error_count
    FROM $logs WHERE level = 'ERROR' GROUP BY ALL
)
QUALIFY row_no <= 20
