SELECT detected_at, service, confidence,
       CASE WHEN confidence >= 75 THEN 'red' WHEN confidence >= 40 THEN 'orange' ELSE 'yellow' END AS band
FROM $alerts ORDER BY detected_at, service
