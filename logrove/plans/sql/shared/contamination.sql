-- Needs spread: rows with n_points, mean_errors and std_errors.
SELECT *, CASE WHEN n_points < 20 THEN 5e-2
               WHEN mean_errors = 0 THEN 2e-2
               ELSE round_even(least(greatest(std_errors / mean_errors * 5e-2, 1e-2), 5e-2) * 1e4,
                   0) / 1e4 END AS contamination
FROM spread
