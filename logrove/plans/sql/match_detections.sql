SELECT incident_id, target_service, detected_at, confidence,
       ((epoch_ms(detected_at) - epoch_ms(watch_start)) // (cycle_seconds::BIGINT * 1000) + 1)::INT AS cycle
FROM $watch_periods LEFT JOIN $alerts ON service = target_service AND detected_at >= watch_start
    AND detected_at < watch_end
