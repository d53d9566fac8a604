WITH all_logs AS (
    SELECT * FROM $logs UNION ALL BY NAME SELECT * FROM $stream_ingest
), gains AS (
    SELECT service, date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS detected_at, count(*) AS gained
    FROM $stream_ingest GROUP BY ALL
), earlier AS (
    SELECT service, detected_at, raw_score AS old_raw_score FROM $raise_alerts
), later AS (
    WITH service_logs AS (SELECT * FROM all_logs)
    SELECT service, detected_at, raw_score AS new_raw_score FROM $raise_alerts
)
SELECT service, detected_at,
       CASE WHEN old_raw_score IS NULL THEN 'raised' WHEN new_raw_score IS NULL THEN 'withdrawn'
            WHEN gained IS NULL THEN 'kept' ELSE 'revised' END AS outcome,
       coalesce(gained, 0) AS added_logs, old_raw_score, new_raw_score
FROM earlier FULL JOIN later USING (service, detected_at) LEFT JOIN gains USING (service, detected_at)
