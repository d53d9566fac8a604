WITH RECURSIVE errors AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, trace_id, service, min("timestamp") AS first_at
    FROM $logs WHERE level = 'ERROR' AND trace_id != '' GROUP BY ALL
), failing AS (
    SELECT hour_start, service, min(first_at) AS first_error_at FROM errors GROUP BY ALL
), links AS (
    SELECT DISTINCT hour_start, here.service AS member, there.service AS neighbour
    FROM errors AS here JOIN errors AS there USING (hour_start, trace_id)
), reach AS (
    SELECT hour_start, service, service AS member FROM failing
    UNION
    SELECT hour_start, service, neighbour FROM reach JOIN links USING (hour_start, member)
)
SELECT own.hour_start, own.service, own.first_error_at,
       first(member ORDER BY other.first_error_at, member) AS origin_service, count(*) AS group_size
FROM failing AS own
JOIN reach USING (hour_start, service)
JOIN failing AS other ON other.hour_start = own.hour_start AND other.service = member
GROUP BY ALL
