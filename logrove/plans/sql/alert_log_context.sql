WITH alerted AS (
    SELECT service, date_trunc('minute', detected_at) AS minute_start, count(*) AS alert_count FROM $alerts GROUP BY ALL
), by_message AS (
    SELECT alerted.*, CASE WHEN level = 'ERROR' THEN message END AS error_message,
           count(level) AS logs, count(*) FILTER (level = 'ERROR') AS errors
    FROM alerted LEFT JOIN $logs AS log ON log.service = alerted.service
     AND "timestamp" >= minute_start - INTERVAL 1 MINUTE AND "timestamp" < minute_start + INTERVAL 1 MINUTE
    GROUP BY ALL
)
SELECT service, minute_start, alert_count, sum(logs)::BIGINT AS log_count, sum(errors)::BIGINT AS error_count,
       first(error_message ORDER BY errors DESC, error_message) AS top_message, max(errors) AS top_count
FROM by_message GROUP BY ALL
