SELECT *, detected_at::DATE AS event_date
FROM $alerts WHERE date_trunc('second', detected_at) + INTERVAL 30 DAY > TIMESTAMP '2025-06-12 12:30:00'
