WITH texts AS (SELECT entry_id AS id, enqueued_at AS arrived_at, payload AS text FROM stream_entries)
SELECT * FROM $parsed_texts
