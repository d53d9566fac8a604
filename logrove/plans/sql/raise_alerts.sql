SELECT window_end AS detected_at, service, confidence::FLOAT AS confidence, raw_score::FLOAT AS raw_score,
       error_count::INT AS error_count, warn_count::INT AS warn_count, total_logs::INT AS total_logs,
       error_ratio::FLOAT AS error_ratio, unique_hosts::INT AS unique_hosts
FROM $combine_scores JOIN $minute_features USING (service, window_end) WHERE alerted
