-- Each view is a call to all three endpoints.
WITH views (call_id, view_name, service, level, search_text, lookback_hours, called_at) AS (
    VALUES (1, 'default', '', '', '', 1, TIMESTAMP '2025-06-12 12:30:00'),
           (2, 'filtered', 'edge-gateway', 'error', 'deadline', 168, TIMESTAMP '2025-06-12 12:30:00')
), api_calls AS (
    SELECT *, NULL::TIMESTAMP AS start_at, NULL::TIMESTAMP AS end_at,
           unnest(['logs', 'stats', 'anomalies']) AS endpoint, unnest([100, NULL, 50]) AS row_limit
    FROM views
), alert_stats AS (
    SELECT call_id, date_trunc('hour', detected_at) AS point_at, alert.service, count(*) AS row_count,
           round_even(sum(alert.confidence::DOUBLE) / count(*) * 10, 0) / 10 AS confidence
    FROM views JOIN $alerts AS alert ON detected_at >= called_at - to_hours(lookback_hours) AND detected_at < called_at
    GROUP BY ALL
), shown AS (
    SELECT unnest([1, 2]) AS call_id, 'services' AS panel, service FROM $list_services
    UNION ALL BY NAME
    SELECT call_id, 'logs' AS panel, row_no, "timestamp" AS point_at, service, level, message FROM $answer_log_searches
    UNION ALL BY NAME
    SELECT call_id, 'stats' AS panel, hour_start AS point_at, level, log_count AS row_count FROM $answer_stats_calls
    UNION ALL BY NAME
    SELECT call_id, 'alerts' AS panel, row_no, detected_at AS point_at, service, confidence::DOUBLE AS confidence
    FROM $answer_anomaly_calls
    UNION ALL BY NAME
    SELECT 'alert_stats' AS panel, * FROM alert_stats
    UNION ALL BY NAME
    SELECT call_id, 'summary' AS panel, coalesce(sum(row_count), 0)::BIGINT AS row_count,
           coalesce(floor(sum(confidence::DECIMAL(18, 1)) / count(*) + 5e-1), 0)::DOUBLE AS confidence
    FROM views LEFT JOIN alert_stats USING (call_id) GROUP BY call_id
)
SELECT view_name, panel, row_no, point_at, shown.service, shown.level, message, row_count, confidence
FROM shown JOIN views USING (call_id)
