SELECT service, window_end, row_number() OVER (PARTITION BY service ORDER BY window_end DESC)::INT AS recency,
       * EXCLUDE (service, window_end)
FROM $minute_features QUALIFY recency <= 1440
