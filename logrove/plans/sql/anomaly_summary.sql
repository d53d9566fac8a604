SELECT coalesce(sum(anomaly_count), 0)::BIGINT AS total_anomalies,
       coalesce(floor(sum(avg_confidence::DECIMAL(18, 1)) / count(*) + 5e-1), 0)::INT AS avg_confidence
FROM $hourly_anomaly_stats
