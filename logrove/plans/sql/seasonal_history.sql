SELECT service, hour(window_end)::INT AS hour_of_day, window_end,
       row_number() OVER (PARTITION BY service, hour(window_end) ORDER BY window_end DESC)::INT AS recency,
       * EXCLUDE (service, window_end)
FROM $minute_features QUALIFY recency <= 60
