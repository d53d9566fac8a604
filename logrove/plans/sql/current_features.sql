WITH windowed AS (
    SELECT *, TIMESTAMP '2025-06-12 12:29:45' AS window_end
    FROM $logs WHERE "timestamp" >= window_end - INTERVAL 1 MINUTE AND "timestamp" < window_end
)
SELECT * EXCLUDE (window_end) FROM $window_features
