SELECT date_trunc('hour', detected_at) AS hour_start, service, count(*) AS anomaly_count,
       round_even(sum(confidence::DOUBLE) / count(*) * 10, 0) / 10 AS avg_confidence
FROM $alerts GROUP BY ALL
