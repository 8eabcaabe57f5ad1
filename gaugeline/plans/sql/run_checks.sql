-- Errors and warnings.
-- uses: compared_stations, aligned_series
SELECT *, 'error' AS severity FROM run_errors
UNION ALL
SELECT run_id, variable, 'file_missing', '', 'warn' FROM resolve_run_sources
WHERE variable = 'discharge' AND state = 'file_missing' AND run_id NOT IN (SELECT run_id FROM run_errors)
UNION ALL
SELECT run_id, variable, 'no_overlap', station_id, 'warn'
FROM compared_stations ANTI JOIN aligned_series USING (run_id, station_id, variable)
