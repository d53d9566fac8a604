SELECT row_number() OVER (ORDER BY "timestamp" DESC, level, service, host, message, trace_id, user_id)::INT AS row_no,
       * EXCLUDE (environment)
FROM $logs
WHERE service = 'edge-gateway' AND level = 'INFO'
  AND "timestamp" BETWEEN TIMESTAMP '2025-06-05 12:30:00' AND TIMESTAMP '2025-06-12 12:30:00'
  AND contains(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'warm cache')
QUALIFY row_no <= 100
