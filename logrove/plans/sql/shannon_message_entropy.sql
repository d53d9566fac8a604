WITH shares AS (
    SELECT service, window_end, count(*) / sum(count(*)) OVER (PARTITION BY service, window_end) AS q
    FROM (SELECT *, date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end FROM $logs)
    GROUP BY service, window_end, message
)
SELECT service, window_end, total_logs, count(*) AS unique_messages, sum(-q * log2(q)) + 0e0 AS shannon_entropy,
       message_entropy
FROM shares JOIN $minute_features USING (service, window_end)
GROUP BY ALL
