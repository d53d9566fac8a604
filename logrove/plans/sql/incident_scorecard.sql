SELECT incident_id, scenario, target_service, description, count(cycle) > 0 AS detected,
       min(cycle) AS cycles_to_detect, total_cycles,
       count(DISTINCT confidence)::INT AS detection_count,
       coalesce(round_even(sum(DISTINCT confidence::DOUBLE) / count(DISTINCT confidence) * 10, 0) / 10,
           0) AS avg_confidence,
       coalesce(round_even(max(confidence)::DOUBLE * 10, 0) / 10, 0) AS max_confidence, scenario_start
FROM $watch_periods JOIN $match_detections USING (incident_id, target_service)
GROUP BY ALL
