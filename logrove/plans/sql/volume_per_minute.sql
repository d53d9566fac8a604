SELECT minute_start, service, volume FROM $stream_minute_rollups ORDER BY minute_start, service
