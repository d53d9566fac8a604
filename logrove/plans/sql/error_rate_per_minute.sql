SELECT minute_start, service, error_rate,
       CASE WHEN error_rate >= 20 THEN 'red' WHEN error_rate >= 5 THEN 'yellow' ELSE 'green' END AS band
FROM $stream_minute_rollups ORDER BY minute_start, service
