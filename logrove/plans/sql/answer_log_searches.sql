SELECT call_id,
       row_number() OVER (PARTITION BY call_id ORDER BY "timestamp" DESC, level, service, host, message, trace_id,
           user_id)::INT AS row_no,
       "timestamp", level, service, host, message, trace_id, user_id
FROM (SELECT *,
    translate(coalesce(search_text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS needle
FROM $calls)
JOIN (SELECT *, translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM $logs)
  ON "timestamp" BETWEEN coalesce(start_at, called_at - INTERVAL 1 HOUR) AND coalesce(end_at, TIMESTAMP 'infinity')
WHERE endpoint = 'logs' AND row_limit BETWEEN 0 AND 1000
  AND wanted_service IN ('', service) AND wanted_level IN ('', level) AND contains(folded, needle)
QUALIFY row_no <= row_limit
