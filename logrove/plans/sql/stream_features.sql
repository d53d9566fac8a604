WITH windowed AS (
    SELECT * FROM (
        SELECT *, time_bucket(INTERVAL 5 SECOND, "timestamp") + to_seconds(unnest(range(5, 65, 5))) AS window_end
        FROM $queued_logs
    ) WHERE enqueued_at < window_end
)
SELECT * FROM $window_features
