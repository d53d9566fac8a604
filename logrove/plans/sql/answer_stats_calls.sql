SELECT call_id, date_trunc('hour', "timestamp") AS hour_start, level, count(*) AS log_count
FROM $calls JOIN $logs ON "timestamp" >= called_at - to_hours(lookback_hours) AND "timestamp" < called_at
WHERE endpoint = 'stats' AND lookback_hours <= 168 AND wanted_service IN ('', service)
GROUP BY ALL
