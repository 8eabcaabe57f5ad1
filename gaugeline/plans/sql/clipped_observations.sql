-- The matched stations' readings within each file's period.
-- uses: match_stations, ingest_observations, solver_data_lines
SELECT run_id, station_id, variable, ts, if(variable = 'waterlevel', value + gauge_zero_m, value) AS obs
FROM match_stations
JOIN ingest_stations USING (station_id)
JOIN resolve_run_sources USING (run_id)
JOIN (SELECT file_path, min(ts) AS sim_start, max(ts) AS sim_end FROM solver_data_lines GROUP BY ALL) USING (file_path)
JOIN ingest_observations USING (station_id, variable)
WHERE matched AND state = 'ready' AND ts BETWEEN sim_start AND sim_end AND obs IS NOT NULL
