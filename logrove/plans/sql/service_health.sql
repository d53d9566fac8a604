SELECT service, count(*) FILTER ("timestamp" >= TIMESTAMP '2025-06-12 12:25:00') AS recent_logs,
       (recent_logs > 0)::INT AS is_up, CASE WHEN recent_logs > 0 THEN 'UP' ELSE 'DOWN' END AS status,
       max("timestamp") AS last_seen
FROM $logs WHERE "timestamp" < TIMESTAMP '2025-06-12 12:30:00'
GROUP BY service
