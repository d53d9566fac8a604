-- Minute counts of the rows of arrivals, where a minute closes ten minutes after its end.
WITH judged AS (
    SELECT service, level, date_trunc('minute', "timestamp") AS minute_start,
           minute_start < date_trunc('minute', arrived_at) - INTERVAL 10 MINUTE AS late,
           minute_start < date_trunc('minute', max(arrived_at) OVER ()) - INTERVAL 10 MINUTE AS closed
    FROM arrivals
)
SELECT minute_start, service, count(*) FILTER (NOT late) AS volume,
       count(*) FILTER (NOT late AND level = 'ERROR') AS error_count,
       round_even(error_count / greatest(volume, 1) * 100 * 100, 0) / 100 AS error_rate,
       closed, count(*) FILTER (late) AS late_count
FROM judged GROUP BY minute_start, service, closed
