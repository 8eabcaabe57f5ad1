-- Each observation on the segment of the simulation that holds its time.
-- uses: clipped_observations, simulated_segments
SELECT o.run_id, station_id, o.variable, ts, obs,
       if(ts = from_ts, from_value,
          from_value + (to_value - from_value) * (epoch(ts - from_ts) / epoch(to_ts - from_ts))) AS sim
FROM (SELECT c.*, i_id FROM clipped_observations AS c JOIN match_stations USING (run_id, station_id)) AS o
ASOF JOIN simulated_segments AS s
    ON o.run_id = s.run_id AND o.variable = s.variable AND o.i_id = s.i_id AND ts >= from_ts
WHERE sim IS NOT NULL
