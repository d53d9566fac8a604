WITH RECURSIVE models AS (
    SELECT * FROM $current_models
), nodes AS (
    SELECT model_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models)
), walk AS (
    SELECT model_id, window_end, unnest(generate_series(1, n_trees)) AS tree_no, 0 AS node_no, 0 AS edges,
           [error_count, warn_count, total_logs, error_ratio, unique_hosts, error_burst, message_entropy] AS vector
    FROM $minute_features JOIN (SELECT service, hour_of_day, model_id, len(trees) AS n_trees
    FROM models) USING (service)
    WHERE hour_of_day IN (-1, hour(window_end))
    UNION ALL
    SELECT model_id, window_end, tree_no,
           CASE WHEN vector[feature + 1] <= threshold THEN left_node ELSE right_node END, edges + 1, vector
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) WHERE feature >= 0
), expected AS (
    SELECT size, CASE WHEN size <= 2 THEN size - 1
           ELSE 2 * (ln(size - 1) + 0.5772156649e0) - 2 * (size - 1) / size END AS depth
    FROM (SELECT size FROM nodes UNION SELECT sample_size FROM models)
), paths AS (
    SELECT model_id, window_end, avg(edges + depth) AS mean_path
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN expected USING (size) WHERE feature < 0 GROUP BY ALL
)
SELECT service, window_end, CASE WHEN hour_of_day = -1 THEN 'global' ELSE 'seasonal' END AS model, model_id,
       -pow(2, -mean_path / depth) AS score, score - score_offset AS raw_score, raw_score < 0 AS flagged
FROM paths JOIN models USING (model_id) JOIN expected ON size = sample_size
