WITH spread AS (
    SELECT service, window_end AS trained_at, row_number() OVER (PARTITION BY service ORDER BY window_end) AS cycle,
           count(*) OVER rolling AS n_points, min(window_end) OVER rolling AS oldest_at,
           avg(error_count) OVER rolling AS mean_errors, stddev_pop(error_count) OVER rolling AS std_errors,
           count(*) OVER seasonal AS seasonal_points, min(window_end) OVER seasonal AS seasonal_oldest_at
    FROM $minute_features
    WINDOW rolling AS (PARTITION BY service ORDER BY window_end ROWS 1439 PRECEDING),
           seasonal AS (PARTITION BY service, hour(window_end) ORDER BY window_end ROWS 59 PRECEDING)
), cycles AS (SELECT * FROM $contamination)
SELECT service, -1 AS hour_of_day, cycle, trained_at, n_points::INT AS n_points, oldest_at, contamination
FROM cycles WHERE cycle = 20 OR cycle % 60 = 0
UNION ALL
SELECT service, hour(trained_at)::INT, cycle, trained_at, seasonal_points::INT, seasonal_oldest_at, contamination
FROM cycles WHERE cycle % 60 = 0 AND seasonal_points >= 20
