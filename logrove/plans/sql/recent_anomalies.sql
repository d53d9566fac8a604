SELECT row_number() OVER (
           ORDER BY detected_at DESC, service, confidence, raw_score, error_count, warn_count, total_logs, error_ratio,
           unique_hosts
       )::INT AS row_no, *
FROM $alerts WHERE detected_at >= TIMESTAMP '2025-06-11 12:30:00' AND detected_at < TIMESTAMP '2025-06-12 12:30:00'
QUALIFY row_no <= 100
