SELECT date_trunc('hour', detected_at) AS hour_start, service, count(*) AS anomaly_count,
       round_even(sum(confidence::DOUBLE) / count(*) * 10, 0) / 10 AS avg_confidence
FROM $alerts WHERE detected_at >= TIMESTAMP '2025-06-11 12:30:00' AND detected_at < TIMESTAMP '2025-06-12 12:30:00'
GROUP BY ALL ORDER BY hour_start DESC, service
