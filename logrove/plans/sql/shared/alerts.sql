-- The stored alerts with their time as UTC wall time.
SELECT * REPLACE (make_timestamp(epoch_us(detected_at)) AS detected_at) FROM anomalies
