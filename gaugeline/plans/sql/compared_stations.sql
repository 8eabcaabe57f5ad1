-- The matched stations of each run and variable that no error stops.
-- uses: run_errors
SELECT m.*, src.variable
FROM match_stations AS m JOIN resolve_run_sources AS src USING (run_id)
WHERE matched AND state = 'ready' AND NOT EXISTS (
    FROM run_errors AS e WHERE e.run_id = m.run_id AND e.variable IN ('waterlevel', src.variable))
