SELECT date_trunc('hour', "timestamp") AS hour_start, service, level, count(*) AS log_count FROM $queued_logs
GROUP BY ALL
