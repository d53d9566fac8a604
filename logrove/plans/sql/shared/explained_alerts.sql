SELECT *, EXISTS (
    SELECT 1 FROM $watch_periods
    WHERE target_service = service AND detected_at >= watch_start AND detected_at < watch_end
) AS explained
FROM $alerts
