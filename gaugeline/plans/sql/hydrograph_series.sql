-- uses: compared_stations, ingest_solver_output, clipped_observations, reference_levels
SELECT run_id, station_id, variable, 'sim' AS series_kind, 'Simulated' AS label, ts, value
FROM compared_stations JOIN ingest_solver_output USING (run_id, variable, i_id)
UNION ALL
SELECT run_id, station_id, variable, 'obs', 'Observed', ts, obs
FROM compared_stations JOIN clipped_observations USING (run_id, station_id, variable)
UNION ALL
SELECT run_id, station_id, variable, 'level', label, NULL, level_m
FROM compared_stations JOIN reference_levels USING (station_id) WHERE variable = 'waterlevel'
