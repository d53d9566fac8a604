SELECT service, hour(window_end)::INT AS hour_of_day, count(*) AS n_vectors, count(DISTINCT window_end::DATE) AS n_days,
       avg(total_logs) AS mean_logs, stddev_pop(total_logs) AS std_logs, avg(error_ratio) AS mean_error_ratio,
       max(error_burst) AS max_burst
FROM $minute_features GROUP BY ALL
