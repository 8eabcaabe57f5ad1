-- uses: ingest_solver_output, finite_sections
WITH peaks AS (
    SELECT run_id, variable, i_id, max(value) AS peak, first(ts ORDER BY value DESC, ts) AS peak_time,
           arg_min(value, ts) AS at_start
    FROM ingest_solver_output GROUP BY run_id, variable, i_id
)
SELECT w.run_id, section_id, river_name, kp, w.i_id, w.peak AS peak_level_m, w.peak_time AS peak_level_time,
       w.peak - w.at_start AS rise_m, d.peak AS peak_discharge_m3s, d.peak_time AS peak_discharge_time
FROM peaks AS w JOIN resolve_run_sources USING (run_id, variable) JOIN finite_sections USING (catalog_path, i_id)
LEFT JOIN peaks AS d ON d.run_id = w.run_id AND d.i_id = w.i_id AND d.variable = 'discharge'
WHERE w.variable = 'waterlevel'
