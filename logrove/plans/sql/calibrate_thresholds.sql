WITH scores AS (
    SELECT service, model_id, list(score ORDER BY score) AS sorted
    FROM $score_features JOIN $rolling_history USING (service, window_end) WHERE model = 'global' GROUP BY ALL
), ranked AS (
    SELECT *, contamination * (n_points - 1) AS place, floor(place)::INT AS whole
    FROM scores JOIN $service_contamination USING (service) WHERE n_points >= 20
)
SELECT ranked.service, model_id, ranked.n_points, ranked.contamination, score_offset AS old_offset,
       sorted[whole + 1] + (sorted[whole + 2] - sorted[whole + 1]) * (place - whole) AS new_offset
FROM ranked JOIN saved_models USING (model_id)
