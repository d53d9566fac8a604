SELECT date_trunc('millisecond', arrived_at) AS "timestamp", upper(fields['level']) AS level,
       fields['service'] AS service,
       'collector-01' AS host, 'dev' AS environment, fields['message'] AS message,
       coalesce(fields['trace_id'], '') AS trace_id, coalesce(fields['user_id'], '') AS user_id
FROM $checked_requests WHERE reject_reason IS NULL
