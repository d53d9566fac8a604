SELECT service, checked_at::DATE AS event_date, count(DISTINCT checked_at)::INT AS up_minutes,
       min(checked_at) AS first_up_at, max(checked_at) AS last_up_at
FROM (SELECT service, date_trunc('minute', "timestamp") + to_minutes(unnest([1, 2, 3, 4, 5])) AS checked_at FROM $logs)
GROUP BY ALL
