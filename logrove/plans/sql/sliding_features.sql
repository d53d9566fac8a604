WITH windowed AS (SELECT *,
    time_bucket(INTERVAL 5 SECOND, "timestamp") + to_seconds(unnest(range(5, 65, 5))) AS window_end FROM $logs)
SELECT * FROM $window_features
