SELECT detected_at, service, total_logs, error_ratio, incident_type,
       CASE WHEN confidence >= 75 THEN 'high' WHEN confidence >= 40 THEN 'medium' ELSE 'low' END AS confidence_band,
       CASE WHEN error_ratio::DOUBLE * 100 >= 75 THEN 'high' WHEN error_ratio::DOUBLE * 100 >= 40 THEN 'medium'
           ELSE 'low' END AS error_band
FROM $typed_alerts
