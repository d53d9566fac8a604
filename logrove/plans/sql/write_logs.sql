SELECT "timestamp"::DATE AS event_date, service, level, count(*) AS log_count,
       min("timestamp") AS first_at, max("timestamp") AS last_at, sum(length(message))::BIGINT AS message_chars
FROM $logs GROUP BY ALL
