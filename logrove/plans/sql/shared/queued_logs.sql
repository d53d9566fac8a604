-- The decodable queue entries as log rows.
WITH pieces AS (
    SELECT *, regexp_extract(
        regexp_replace(fields['timestamp'], '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)$', '\1-\2-\3T\4:\5:\6'),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{1,3})\d*)?)?'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'seconds', 'millis', 'sign', 'zone_hours', 'zone_minutes']) AS part
    FROM $parsed_entries WHERE type = 'OBJECT'
), timed AS (
    SELECT *, CASE WHEN part.day >= '0001' THEN
        try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                 || coalesce(nullif(part.seconds, ''), ':00') || coalesce(part.millis, '') AS TIMESTAMP)
        - to_hours(coalesce(try_cast(part.sign || part.zone_hours AS INT), 0))
        - to_minutes(coalesce(try_cast(part.sign || part.zone_minutes AS INT), 0))
    END AS stated_at
    FROM pieces
)
SELECT coalesce(stated_at, arrived_at) AS "timestamp",
       coalesce(fields['level'], 'INFO') AS level,
       coalesce(fields['service'], 'unknown') AS service,
       coalesce(fields['host'], 'unknown') AS host,
       coalesce(fields['environment'], 'dev') AS environment,
       coalesce(fields['message'], '') AS message,
       coalesce(fields['trace_id'], '') AS trace_id,
       coalesce(fields['user_id'], '') AS user_id,
       id AS entry_id, arrived_at AS enqueued_at, stated_at IS NULL AS used_fallback
FROM timed
