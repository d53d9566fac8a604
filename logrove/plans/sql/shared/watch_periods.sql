SELECT * REPLACE (make_timestamp(epoch_us(scenario_start)) AS scenario_start),
       date_trunc('second', make_timestamp(epoch_us(scenario_start))) AS watch_start,
       watch_start + to_seconds(cycle_seconds::BIGINT * total_cycles) AS watch_end
FROM incidents
