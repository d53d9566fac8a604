SELECT service, vector_no::INT AS vector_no, save_id, v[1] AS error_count, v[2] AS warn_count, v[3] AS total_logs,
       v[4] AS error_ratio, v[5] AS unique_hosts, v[6] AS error_burst, v[7] AS message_entropy
FROM (
    SELECT service, save_id, unnest(vectors) AS v, generate_subscripts(vectors, 1) AS vector_no
    FROM (SELECT *, vectors_json::JSON::DOUBLE[][] AS vectors FROM $current_saves)
)
