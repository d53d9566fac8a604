SELECT service, window_end - INTERVAL 1 MINUTE AS minute_start, hour(minute_start)::INT AS hour_of_day,
       * EXCLUDE (service, window_end) REPLACE (error_count AS error_burst)
FROM $minute_features
WHERE window_end > TIMESTAMP '2025-06-11 12:30:00' AND window_end <= TIMESTAMP '2025-06-12 12:30:00'
ORDER BY service, minute_start
