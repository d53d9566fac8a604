SELECT "timestamp"::DATE AS event_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_expired, min("timestamp") FILTER (kept) AS oldest_kept
FROM (SELECT *, date_trunc('second', "timestamp") + INTERVAL 30 DAY > TIMESTAMP '2025-06-12 12:30:00' AS kept
FROM $logs)
GROUP BY ALL
