SELECT run_id, count(*)::INT AS total_scenarios, count(*) FILTER (detected)::INT AS passed,
       total_scenarios - passed AS missed,
       round_even(passed / total_scenarios * 100 * 10, 0) / 10 AS detection_rate, total_scenarios AS scenario_rows
FROM incidents JOIN $incident_scorecard USING (incident_id)
GROUP BY run_id
