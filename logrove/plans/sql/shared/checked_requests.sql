WITH texts AS (SELECT request_id AS id, received_at AS arrived_at, body AS text FROM log_requests)
SELECT *, CASE WHEN type IS NULL THEN 'not_json'
               WHEN type != 'OBJECT' THEN 'not_object'
               WHEN types['level'] IS DISTINCT FROM 'VARCHAR' THEN 'level'
               WHEN types['service'] IS DISTINCT FROM 'VARCHAR' THEN 'service'
               WHEN types['message'] IS DISTINCT FROM 'VARCHAR' THEN 'message'
               WHEN types['trace_id'] != 'VARCHAR' THEN 'trace_id'
               WHEN types['user_id'] != 'VARCHAR' THEN 'user_id'
               WHEN types['metadata'] != 'OBJECT' THEN 'metadata' END AS reject_reason
FROM $parsed_texts
