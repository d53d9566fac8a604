WITH spread AS (
    SELECT service, count(*)::INT AS n_points, avg(error_count) AS mean_errors, stddev_pop(error_count) AS std_errors
    FROM $rolling_history GROUP BY service
)
SELECT * FROM $contamination
