SELECT trace_id, count(*) AS log_count, count(*) FILTER (level = 'ERROR') AS error_count,
       count(DISTINCT service) AS service_count,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       first(service ORDER BY "timestamp", service, message) FILTER (level = 'ERROR') AS first_error_service,
       first(message ORDER BY "timestamp", service, message) FILTER (level = 'ERROR') AS first_error_message
FROM $logs WHERE trace_id != ''
GROUP BY trace_id HAVING error_count > 0
