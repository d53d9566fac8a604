WITH arrivals AS (SELECT *, "timestamp" AS arrived_at FROM $logs)
SELECT * FROM $closing_minutes
