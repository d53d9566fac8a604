SELECT service, window_end, raw_score, model AS model_used, flagged,
       least(round_even(abs(raw_score) / 1e-1 * 100 * 10, 0) / 10, 100) AS confidence,
       flagged AND confidence >= 25 AS alerted
FROM $score_features
QUALIFY row_number() OVER (PARTITION BY service, window_end ORDER BY raw_score, model DESC) = 1
