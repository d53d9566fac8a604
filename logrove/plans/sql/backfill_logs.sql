SELECT "timestamp"::DATE AS event_date, service, count(*) FILTER (NOT added) AS existing_rows,
       count(*) FILTER (added) AS added_rows, count(*) AS total_rows
FROM (SELECT *, false AS added FROM $logs UNION ALL SELECT *, true FROM $stream_ingest)
GROUP BY ALL
