-- uses: waterlevel_comparison
SELECT run_id, station_id AS upstream_station_id, lead(station_id) OVER down AS downstream_station_id, river_name,
       kp - lead(kp) OVER down AS distance_km,
       epoch(lead(obs_peak_time) OVER down - obs_peak_time) / 3600 AS obs_travel_hours,
       epoch(lead(sim_peak_time) OVER down - sim_peak_time) / 3600 AS sim_travel_hours,
       sim_travel_hours - obs_travel_hours AS travel_error_hours
FROM waterlevel_comparison WHERE n_points > 0 AND kp IS NOT NULL
WINDOW down AS (PARTITION BY run_id, river_name ORDER BY kp DESC, station_id)
QUALIFY downstream_station_id IS NOT NULL
