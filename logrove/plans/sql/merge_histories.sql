WITH merged AS (
    SELECT * EXCLUDE (save_id) FROM $load_histories
    UNION ALL BY NAME
    SELECT vector.* FROM $minute_features AS vector LEFT JOIN $current_saves USING (service)
    WHERE saved_at IS NULL OR window_end > saved_at
)
SELECT service,
       row_number() OVER (PARTITION BY service ORDER BY window_end DESC NULLS LAST, vector_no DESC)::INT AS recency,
       window_end, * EXCLUDE (service, vector_no, window_end)
FROM merged QUALIFY recency <= 1440
