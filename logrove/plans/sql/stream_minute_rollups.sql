SELECT date_trunc('minute', "timestamp") AS minute_start, service, count(*) AS volume,
       count(*) FILTER (level = 'ERROR') AS error_count,
       round_even(error_count / volume * 100 * 100, 0) / 100 AS error_rate
FROM $logs GROUP BY minute_start, service
