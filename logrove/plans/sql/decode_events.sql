WITH audited AS (
    SELECT entry_id, types, ['level', 'service', 'host', 'environment', 'message', 'trace_id', 'user_id'] AS names,
           CASE WHEN payload IS NULL THEN 'missing' WHEN type IS NULL THEN 'not_json'
                WHEN type != 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status
    FROM stream_entries JOIN $parsed_entries ON id = entry_id
)
SELECT entry_id, status,
       CASE WHEN status = 'ok' THEN
           coalesce(array_to_string([name FOR name IN names IF coalesce(types[name], 'NULL') = 'NULL'], ','),
               '') END AS defaulted,
       CASE WHEN status = 'ok' THEN
           coalesce(array_to_string([name FOR name IN names IF types[name] NOT IN ('NULL', 'VARCHAR')], ','),
               '') END AS converted
FROM audited
