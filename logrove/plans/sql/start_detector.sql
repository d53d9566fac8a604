WITH gained AS (
    SELECT service, hour_of_day, count(*) AS vectors FROM $bootstrap_features GROUP BY ALL
), services AS (
    SELECT service, coalesce(sum(restored), 0) AS restored, coalesce(sum(vectors), 0) AS gained,
           max(trained_at) FILTER (hour_of_day = -1) AS saved_at,
           count(*) FILTER (hour_of_day >= 0 AND trained_at IS NOT NULL) AS saved_hours,
           count(DISTINCT hour_of_day)
               FILTER (hour_of_day >= 0 AND (trained_at IS NOT NULL OR vectors >= 20)) AS all_hours
    FROM (SELECT * FROM gained
          UNION ALL BY NAME SELECT service, hour_of_day, trained_at FROM $current_models
          UNION ALL BY NAME SELECT service, 1 AS restored FROM $load_histories)
    GROUP BY service
)
SELECT service,
       CASE WHEN saved_at IS NOT NULL THEN 'saved'
            WHEN gained > 0 AND restored + gained >= 20 THEN 'bootstrap'
            ELSE 'waiting' END AS source,
       (restored + CASE WHEN source = 'saved' THEN 0 ELSE gained END)::BIGINT AS history_points,
       CASE WHEN source = 'bootstrap' THEN TIMESTAMP '2025-06-12 12:30:00' ELSE saved_at END AS global_trained_at,
       (CASE WHEN source = 'bootstrap' THEN all_hours ELSE saved_hours END)::INT AS seasonal_hours
FROM services
