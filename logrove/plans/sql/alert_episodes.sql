WITH marked AS (
    SELECT *, coalesce(detected_at > lag(detected_at) OVER (PARTITION BY service ORDER BY detected_at)
           + INTERVAL 120 SECOND, true) AS opens
    FROM $alerts
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY detected_at) AS episode FROM marked
)
SELECT service, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS alert_count,
       max(confidence) AS max_confidence, min(raw_score) AS min_raw_score
FROM numbered GROUP BY service, episode
