SELECT * EXCLUDE (entry_id, enqueued_at, used_fallback) FROM $queued_logs
