SELECT min_confidence, alert_count, false_count, detected_incidents,
       coalesce(round_even(detected_incidents / nullif((SELECT count(*) FROM incidents), 0) * 100 * 10, 0) / 10,
           0) AS detection_rate
FROM (
    SELECT min_confidence,
           (SELECT count(*) FROM anomalies WHERE confidence >= min_confidence) AS alert_count,
           (SELECT count(*) FROM $explained_alerts WHERE confidence >= min_confidence AND NOT explained) AS false_count,
           (SELECT count(DISTINCT incident_id) FROM $match_detections
           WHERE confidence >= min_confidence) AS detected_incidents
    FROM (SELECT unnest(generate_series(25, 100, 5))::INT AS min_confidence)
)
