SELECT DISTINCT service FROM service_logs ORDER BY service
