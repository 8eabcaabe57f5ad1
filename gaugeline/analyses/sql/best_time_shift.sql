-- Every observation is interpolated under every shift.
-- uses: clipped_observations, simulated_segments
WITH probes AS (
    SELECT *, ts + to_minutes(shift) AS shifted
    FROM (
        SELECT c.*, i_id, unnest(range(-180, 181, 20)) AS shift
        FROM clipped_observations AS c JOIN match_stations USING (run_id, station_id) WHERE variable = 'waterlevel'
    )
), errors AS (
    SELECT p.run_id, station_id, ts, shift,
           if(shifted = from_ts, from_value,
              from_value + (to_value - from_value) * (epoch(shifted - from_ts) / epoch(to_ts - from_ts))) - obs AS miss
    FROM probes AS p ASOF JOIN simulated_segments AS s
        ON s.run_id = p.run_id AND s.variable = p.variable AND s.i_id = p.i_id AND shifted >= from_ts
), spreads AS (
    SELECT run_id, station_id, shift, count(*) AS n_points, stddev_pop(miss) AS spread
    FROM (FROM errors QUALIFY count(miss) OVER (PARTITION BY run_id, station_id, ts) = 19)
    GROUP BY ALL
)
SELECT run_id, station_id, n_points,
       CAST(first(shift ORDER BY round(spread, 9), abs(shift), shift) AS INT) AS best_shift_minutes,
       first(spread ORDER BY round(spread, 9), abs(shift), shift) AS best_spread_m,
       max(spread) FILTER (shift = 0) AS unshifted_spread_m
FROM spreads WHERE n_points >= 6 GROUP BY run_id, station_id, n_points
