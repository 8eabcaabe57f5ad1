-- Each simulated value with the one after it, if any.
-- uses: ingest_solver_output
SELECT run_id, variable, i_id, ts AS from_ts, value AS from_value,
       lead(ts) OVER along AS to_ts, lead(value) OVER along AS to_value
FROM ingest_solver_output
WINDOW along AS (PARTITION BY run_id, variable, i_id ORDER BY ts)
