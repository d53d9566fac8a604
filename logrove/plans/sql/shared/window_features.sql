-- Needs windowed: log rows with a window_end.
WITH bursts AS (
    SELECT *, count(*) FILTER (level = 'ERROR')
              OVER (PARTITION BY service, window_end, time_bucket(INTERVAL 10 SECOND, "timestamp")) AS bucket_errors
    FROM windowed
), counted AS (
    SELECT service, window_end,
           count(*) FILTER (level = 'ERROR') AS error_count,
           count(*) FILTER (level = 'WARN') AS warn_count,
           count(*) AS total_logs,
           error_count / total_logs AS error_ratio,
           count(DISTINCT host) AS unique_hosts,
           max(bucket_errors) AS error_burst,
           count(DISTINCT message) / total_logs AS p
    FROM bursts GROUP BY service, window_end
)
SELECT * EXCLUDE (p),
       round_even((-p * log2(p + 1e-9) - (1 - p) * log2(1 - p + 1e-9)) * 1e4, 0) / 1e4 + 0e0 AS message_entropy
FROM counted
