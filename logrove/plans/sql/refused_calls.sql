SELECT call_id, endpoint,
       CASE WHEN endpoint IN ('stats', 'anomalies') AND lookback_hours > 168 THEN 'look-back above 168 hours'
            WHEN endpoint IN ('logs', 'anomalies') AND row_limit < 0 THEN 'limit below 0'
            WHEN endpoint IN ('logs', 'anomalies') AND row_limit > 1000 THEN 'limit above 1000' END AS reason
FROM api_calls WHERE reason IS NOT NULL
