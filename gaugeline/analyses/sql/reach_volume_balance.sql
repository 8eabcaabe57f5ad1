-- uses: ingest_solver_output, finite_sections
WITH reaches AS (
    SELECT catalog_path, river_name, section_id AS upstream_section_id, i_id,
           lead(section_id) OVER down AS downstream_section_id, lead(i_id) OVER down AS next_i_id
    FROM finite_sections WHERE river_name IS NOT NULL AND kp IS NOT NULL AND i_id IS NOT NULL
    WINDOW down AS (PARTITION BY catalog_path, river_name ORDER BY kp DESC, section_id)
), inflows AS MATERIALIZED (
    SELECT * FROM resolve_run_sources JOIN reaches USING (catalog_path)
    JOIN ingest_solver_output USING (run_id, variable, i_id)
    WHERE variable = 'discharge'
), steps AS (
    SELECT a.run_id, upstream_section_id, downstream_section_id, river_name,
           (a.value + lag(a.value) OVER along) / 2 * epoch(a.ts - lag(a.ts) OVER along) AS flowed_in,
           (b.value + lag(b.value) OVER along) / 2 * epoch(a.ts - lag(a.ts) OVER along) AS flowed_out
    FROM inflows AS a
    JOIN ingest_solver_output AS b
        ON b.run_id = a.run_id AND b.variable = a.variable AND b.i_id = next_i_id AND b.ts = a.ts
    WINDOW along AS (PARTITION BY a.run_id, upstream_section_id ORDER BY a.ts)
)
SELECT run_id, upstream_section_id, downstream_section_id, river_name, count(*) AS time_steps,
       sum(flowed_in) AS inflow_m3, sum(flowed_out) AS outflow_m3,
       100 * (outflow_m3 - inflow_m3) / nullif(inflow_m3, 0) AS gain_percent
FROM steps GROUP BY run_id, upstream_section_id, downstream_section_id, river_name HAVING time_steps > 1
