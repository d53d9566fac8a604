SELECT service, hour_of_day, count(*)::INT AS n_points, count(*) >= 20 AS ready
FROM (SELECT service, hour_of_day FROM $seasonal_history UNION ALL SELECT service, -1 FROM $rolling_history)
GROUP BY ALL
