SELECT date_trunc('hour', "timestamp") AS hour_start, level, count(*) AS log_count
FROM $logs WHERE "timestamp" >= TIMESTAMP '2025-06-11 12:30:00' AND "timestamp" < TIMESTAMP '2025-06-12 12:30:00'
GROUP BY ALL ORDER BY hour_start DESC, level
