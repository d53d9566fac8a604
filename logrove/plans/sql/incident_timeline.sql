WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY detected_at DESC, service, confidence, raw_score, error_count, warn_count, total_logs, error_ratio,
        unique_hosts
    )::INT AS row_no
    FROM $typed_alerts
)
SELECT row_no, detected_at, service, round_even(confidence::DOUBLE * 10, 0) / 10 AS confidence, error_count,
       warn_count, total_logs,
       round_even(share * 10, 0) / 10 AS error_pct, incident_type
FROM (SELECT *, error_ratio::DOUBLE * 100 AS share FROM numbered WHERE row_no <= 100)
