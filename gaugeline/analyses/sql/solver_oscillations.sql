-- uses: ingest_solver_output
SELECT run_id, i_id, count(*) AS reversals, min(ts) AS first_ts, max(ts) AS last_ts,
       max(least(abs(step_in), abs(step_out))) AS max_swing_m
FROM (
    SELECT *, round(value - lag(value) OVER along, 6) AS step_in, round(lead(value) OVER along - value, 6) AS step_out
    FROM ingest_solver_output WHERE variable = 'waterlevel'
    WINDOW along AS (PARTITION BY run_id, i_id ORDER BY ts)
)
WHERE (step_in > 0.05 AND step_out < -0.05) OR (step_in < -0.05 AND step_out > 0.05)
GROUP BY run_id, i_id HAVING reversals >= 3
