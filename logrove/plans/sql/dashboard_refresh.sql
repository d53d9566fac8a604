WITH recent_logs AS (
    SELECT * FROM $logs WHERE "timestamp" BETWEEN TIMESTAMP '2025-06-12 11:30:00' AND TIMESTAMP '2025-06-12 12:30:00'
), recent_alerts AS (
    SELECT * FROM $typed_alerts
    WHERE detected_at BETWEEN TIMESTAMP '2025-06-12 11:30:00' AND TIMESTAMP '2025-06-12 12:30:00'
), minutes AS (
    SELECT date_trunc('minute', "timestamp") AS point_at, service, count(*) AS volume,
           count(*) FILTER (level = 'ERROR') / count(*) * 100 AS rate
    FROM recent_logs GROUP BY ALL
)
SELECT 'volume' AS panel, point_at, service, NULL::VARCHAR AS detail, volume::DOUBLE AS figure FROM minutes
UNION ALL
SELECT 'error_rate', point_at, service, NULL, round_even(rate * 100, 0) / 100 FROM minutes
UNION ALL
SELECT 'confidence', detected_at, service, NULL, confidence::DOUBLE FROM recent_alerts
UNION ALL
SELECT DISTINCT 'health', NULL, service, NULL, 1 FROM recent_logs
WHERE "timestamp" >= TIMESTAMP '2025-06-12 12:25:00' AND "timestamp" < TIMESTAMP '2025-06-12 12:30:00'
UNION ALL
(SELECT 'top_errors', NULL, service, message, count(*) FROM recent_logs WHERE level = 'ERROR'
 GROUP BY service, message ORDER BY count(*) DESC, service, message LIMIT 20)
UNION ALL
(SELECT 'timeline', detected_at, service, incident_type, round_even(confidence::DOUBLE * 10, 0) / 10 FROM recent_alerts
 ORDER BY detected_at DESC, service, confidence, raw_score, error_count, warn_count, total_logs, error_ratio,
          unique_hosts LIMIT 100)
