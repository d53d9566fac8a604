WITH times AS (
    SELECT service, seen_at, lag(seen_at) OVER in_order AS previous_at,
           lead(seen_at, 1, TIMESTAMP '2025-06-12 12:30:00') OVER in_order AS next_at
    FROM (SELECT DISTINCT service, "timestamp" AS seen_at FROM $logs
    WHERE "timestamp" < TIMESTAMP '2025-06-12 12:30:00')
    WINDOW in_order AS (PARTITION BY service ORDER BY seen_at)
)
SELECT service, seen_at AS changed_at, 'UP' AS status FROM times
WHERE previous_at IS NULL OR seen_at > previous_at + INTERVAL 5 MINUTE
UNION ALL
SELECT service, seen_at + INTERVAL 5 MINUTE, 'DOWN' FROM times WHERE next_at > seen_at + INTERVAL 5 MINUTE
