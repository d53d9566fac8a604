SELECT row_number() OVER (ORDER BY error_count DESC, service, message)::INT AS row_no, *,
       CASE WHEN error_count >= 50 THEN 'red' WHEN error_count >= 10 THEN 'orange' ELSE 'yellow' END AS band
FROM (SELECT service, message, count(*) AS error_count FROM service_logs WHERE level = 'ERROR' GROUP BY ALL)
QUALIFY row_no <= 20
