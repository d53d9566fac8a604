SELECT service, host, count(*) AS entry_count, count(*) FILTER (used_fallback) AS fallback_count,
       count(*) FILTER (lag_ms >= 60000) AS missed_count, count(*) FILTER (lag_ms < 0) AS future_count,
       max(lag_ms) AS max_lag_ms
FROM (SELECT *, epoch_ms(enqueued_at) - epoch_ms("timestamp") AS lag_ms FROM $queued_logs)
GROUP BY ALL
