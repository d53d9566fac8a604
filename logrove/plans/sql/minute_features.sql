WITH windowed AS (SELECT *, date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end FROM $logs)
SELECT * FROM $window_features
