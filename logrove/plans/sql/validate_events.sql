SELECT id AS request_id, reject_reason IS NULL AS accepted, reject_reason FROM $checked_requests
