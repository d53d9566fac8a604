SELECT service, hour_of_day, model_id, trained_at, sample_size, score_offset, len(trees)::INT AS n_trees,
       len(flatten(trees)) AS n_nodes
FROM $current_models
