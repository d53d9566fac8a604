SELECT call_id, row_number() OVER (
           PARTITION BY call_id
           ORDER BY detected_at DESC, service, confidence, raw_score, error_count, warn_count, total_logs, error_ratio,
           unique_hosts
       )::INT AS row_no, alert.*
FROM $calls JOIN $alerts AS alert ON detected_at >= called_at - to_hours(lookback_hours) AND detected_at < called_at
WHERE endpoint = 'anomalies' AND lookback_hours <= 168 AND row_limit BETWEEN 0 AND 1000
    AND wanted_service IN ('', service)
QUALIFY row_no <= row_limit
