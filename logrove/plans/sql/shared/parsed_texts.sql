-- Needs texts(id, arrived_at, text). Gives the text's JSON type, null unless it is strict JSON, and for
-- an object the type and text of each key's last value.
WITH checked AS (
    SELECT id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN json_valid(text)
                 AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN text END AS strict
    FROM texts
), last_values AS (
    SELECT checked.id, member.key, arg_max(member.type, member.id) AS type,
           arg_max_null(member.value ->> '$', member.id) AS text
    FROM checked, json_each(CASE WHEN json_type(strict) = 'OBJECT' THEN strict ELSE '{}' END) AS member
    GROUP BY ALL
), objects AS (
    SELECT id, map_from_entries(list((key, type))) AS types, map_from_entries(list((key, text))) AS fields
    FROM last_values GROUP BY id
)
SELECT id, arrived_at, json_type(strict) AS type, types, fields FROM checked LEFT JOIN objects USING (id)
