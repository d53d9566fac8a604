SELECT * REPLACE (make_timestamp(epoch_us(trained_at)) AS trained_at)
FROM saved_models
WHERE len(trees) > 0 AND score_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY service, hour_of_day ORDER BY trained_at DESC, model_id DESC) = 1
