-- uses: validate_runs
SELECT run_id, status, matched, unmatched, level_nse, discharge_state, discharge_nse,
       (SELECT count(*) FROM graded_stations AS s WHERE s.run_id = r.run_id) AS score_rows
FROM validate_runs AS r
