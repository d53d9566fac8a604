WITH grammar AS (
    SELECT '[ \t\r\n]*' AS gap,
           gap || '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?' || gap AS number,
           gap || '\[' || number || '(,' || number || '){6}\]' || gap AS vector
)
SELECT service, save_id, make_timestamp(epoch_us(saved_at)) AS saved_at, vectors_json
FROM saved_histories
WHERE regexp_full_match(vectors_json,
    (SELECT gap || '\[(' || vector || '(,' || vector || ')*|' || gap || ')\]' || gap FROM grammar))
QUALIFY row_number() OVER (PARTITION BY service ORDER BY saved_at DESC, save_id DESC) = 1
