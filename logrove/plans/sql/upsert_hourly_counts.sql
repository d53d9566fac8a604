SELECT date_trunc('hour', "timestamp") AS hour_start, service, level, count(*) AS log_count
FROM (SELECT * FROM $logs UNION ALL SELECT * FROM $stream_ingest)
GROUP BY ALL
