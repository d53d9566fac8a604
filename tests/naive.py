"""Naive reference implementations of the Isolation Forest and the detection loop, used to validate the Spark jobs."""

import math
import statistics
from collections import defaultdict

import numpy as np

from logrove.schemas import FEATURES, GLOBAL_HOUR


def to_feature_vector(row):
    return [float(row[name]) for name in FEATURES]


def average_path_length(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def grow_trees(vectors, n_trees, rng):
    """Build an Isolation Forest recursively and return it in the model exchange format."""
    sample_size = min(256, len(vectors))

    def build_subtree(nodes, samples, remaining_depth):
        node = {"feature": -1, "size": len(samples)}
        node_index = len(nodes)
        nodes.append(node)
        feature_ranges = [
            (feature, min(column), max(column))
            for feature, column in enumerate(zip(*samples))
        ]
        splittable_ranges = [entry for entry in feature_ranges if entry[1] < entry[2]]
        if splittable_ranges and remaining_depth:
            feature, low, high = rng.choice(splittable_ranges)
            threshold = rng.uniform(low, high)
            node.update(
                feature=feature,
                threshold=threshold,
                left_node=build_subtree(
                    nodes,
                    [sample for sample in samples if sample[feature] <= threshold],
                    remaining_depth - 1,
                ),
                right_node=build_subtree(
                    nodes,
                    [sample for sample in samples if sample[feature] > threshold],
                    remaining_depth - 1,
                ),
            )
        return node_index

    trees = [[] for _ in range(n_trees)]
    for nodes in trees:
        build_subtree(
            nodes, rng.sample(vectors, sample_size), math.ceil(math.log2(sample_size))
        )
    return {"trees": trees, "sample_size": sample_size}


def score(model, vector):
    total_path_length = 0.0
    for nodes in model["trees"]:
        node = nodes[0]
        while node["feature"] >= 0:
            node = nodes[
                node[
                    (
                        "left_node"
                        if vector[node["feature"]] <= node["threshold"]
                        else "right_node"
                    )
                ]
            ]
            total_path_length += 1
        total_path_length += average_path_length(node["size"])
    return -(
        2
        ** (
            -total_path_length
            / len(model["trees"])
            / average_path_length(model["sample_size"])
        )
    )


def fit_forest(vectors, n_trees, contamination, rng):
    model = grow_trees(vectors, n_trees, rng)
    scores = [score(model, vector) for vector in vectors]
    return model | {
        "mean_score": statistics.fmean(scores),
        "score_offset": float(np.quantile(scores, contamination)),
    }


def estimate_contamination(vectors):
    errors = [vector[0] for vector in vectors]
    if not any(errors):
        return 0.02
    return round(
        min(
            max(statistics.pstdev(errors) / statistics.fmean(errors) * 0.05, 0.01), 0.05
        ),
        4,
    )


def run_detector_loop(rows, settings, fit_model, histories=(), models=()):
    """Score feature rows sequentially. ``fit_model(key, cycle, vectors, contamination)`` supplies each model.

    ``histories`` and ``models`` hold the initial state, keyed by service and hour of day.
    """
    histories, models, cycles = (
        defaultdict(list, histories),
        dict(models),
        defaultdict(int),
    )
    verdicts = []
    for row in sorted(rows, key=lambda row: row["window_end"]):
        service = row["service"]
        window_end = row["window_end"]
        global_key, seasonal_key = (service, GLOBAL_HOUR), (service, window_end.hour)
        histories[global_key] = [*histories[global_key], to_feature_vector(row)][
            -settings.history_size :
        ]
        histories[seasonal_key] = [*histories[seasonal_key], to_feature_vector(row)][
            -settings.seasonal_history_size :
        ]
        cycles[service] += 1
        is_refit = cycles[service] % settings.refit_every == 0
        for key, is_due in (
            (global_key, is_refit or global_key not in models),
            (seasonal_key, is_refit),
        ):
            if is_due and len(histories[key]) >= settings.min_points:
                model = fit_model(
                    key,
                    cycles[service],
                    histories[key],
                    estimate_contamination(histories[global_key]),
                )
                models[key] = model | {"trained_at": window_end}

        available_models = {
            name: models[key]
            for name, key in (("seasonal", seasonal_key), ("global", global_key))
            if key in models
        }
        raw_scores = {
            name: round(
                score(model, to_feature_vector(row)) - model["score_offset"], 14
            )
            for name, model in available_models.items()
        }
        if raw_scores:
            model_used = min(raw_scores, key=raw_scores.get)
            confidence = min(
                round(abs(raw_scores[model_used]) / 0.1 * 100 * 10) / 10, 100.0
            )
            verdicts.append(
                {
                    "service": service,
                    "window_end": window_end,
                    "cycle": cycles[service],
                    "history_points": len(histories[global_key]),
                    "global_trained_at": available_models.get("global", {}).get(
                        "trained_at"
                    ),
                    "seasonal_trained_at": available_models.get("seasonal", {}).get(
                        "trained_at"
                    ),
                    "raw_score": raw_scores[model_used],
                    "model_used": model_used,
                    "confidence": confidence,
                    "alerted": raw_scores[model_used] < 0
                    and confidence >= settings.min_confidence,
                }
            )
    return verdicts
