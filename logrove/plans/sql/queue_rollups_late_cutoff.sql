WITH arrivals AS (SELECT *, enqueued_at AS arrived_at FROM $queued_logs)
SELECT * FROM $closing_minutes
