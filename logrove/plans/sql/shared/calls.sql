-- The recorded calls with their defaults filled in.
SELECT call_id, endpoint, search_text,
       make_timestamp(epoch_us(called_at)) AS called_at,
       make_timestamp(epoch_us(start_at)) AS start_at,
       make_timestamp(epoch_us(end_at)) AS end_at,
       coalesce(service, '') AS wanted_service,
       upper(coalesce(level, '')) AS wanted_level,
       greatest(coalesce(lookback_hours, 24), 0) AS lookback_hours,
       coalesce(row_limit, 100) AS row_limit
FROM api_calls
