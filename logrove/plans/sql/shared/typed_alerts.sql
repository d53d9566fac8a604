SELECT *, CASE WHEN total_logs > 50 AND error_ratio::DOUBLE < 1e-1 THEN 'volume_storm'
               WHEN error_ratio::DOUBLE > 4e-1 THEN 'error_spike'
               WHEN error_ratio::DOUBLE > 15e-2 THEN 'high_error_ratio'
               WHEN total_logs = 0 THEN 'silence'
               ELSE 'anomaly' END AS incident_type
FROM $alerts
