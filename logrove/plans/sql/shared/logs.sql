-- The logs with their time as UTC wall time, whatever the session's zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM service_logs
