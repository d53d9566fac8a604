WITH recent AS (
    SELECT * FROM $minute_features
    WHERE window_end > TIMESTAMP '2025-06-11 12:30:00' AND window_end <= TIMESTAMP '2025-06-12 12:30:00'
), minutes AS (
    SELECT service,
           unnest(generate_series(min(window_end), TIMESTAMP '2025-06-12 12:30:00', INTERVAL 1 MINUTE)) AS window_end
    FROM recent GROUP BY service
)
SELECT service, window_end, total_logs IS NULL AS silent, coalesce(COLUMNS(* EXCLUDE (service, window_end)), 0)
FROM minutes LEFT JOIN recent USING (service, window_end)
