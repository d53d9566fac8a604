SELECT entry_id, "timestamp", used_fallback FROM $queued_logs
