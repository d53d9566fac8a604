SELECT 'trace_id' AS matched_by, * FROM $logs WHERE trace_id = '00000000feedf00d'
UNION ALL
SELECT 'user_id', * FROM $logs WHERE user_id = 'probe-0'
