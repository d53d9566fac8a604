SELECT date_trunc('hour', "timestamp") AS hour_start,
       count(*) FILTER (level = 'ERROR') AS error_count, count(*) FILTER (level = 'WARN') AS warn_count,
       count(*) FILTER (level = 'INFO') AS info_count, count(*) FILTER (level = 'DEBUG') AS debug_count
FROM $logs WHERE "timestamp" >= TIMESTAMP '2025-06-05 12:30:00' AND "timestamp" < TIMESTAMP '2025-06-12 12:30:00'
GROUP BY ALL
