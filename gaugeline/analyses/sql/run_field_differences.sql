-- All values of a study's section on one time line, the baseline's first.
-- uses: ingest_solver_output
WITH members AS (
    SELECT run_id, i_id, ts, value, min(run_id) OVER (PARTITION BY study, catalog_path) AS baseline_run_id,
           if(run_id = baseline_run_id, struct_pack(ts, value), NULL) AS knot
    FROM ingest_solver_output JOIN resolve_run_sources USING (run_id, variable) JOIN model_runs USING (run_id)
    WHERE variable = 'waterlevel' AND study IS NOT NULL AND catalog_path IS NOT NULL
), enclosed AS (
    SELECT *, lag(knot IGNORE NULLS) OVER along AS a, lead(knot IGNORE NULLS) OVER along AS b
    FROM members WINDOW along AS (PARTITION BY baseline_run_id, i_id ORDER BY ts, run_id)
), differences AS (
    SELECT *, value - if(ts = a.ts, a.value,
                         a.value + (b.value - a.value) * (epoch(ts - a.ts) / epoch(b.ts - a.ts))) AS difference
    FROM enclosed
)
SELECT run_id, i_id, baseline_run_id, count(*) AS n_points, avg(difference) AS mean_diff_m,
       min(difference) AS min_diff_m, max(difference) AS max_diff_m, sqrt(avg(difference ^ 2)) AS rms_diff_m
FROM differences WHERE difference IS NOT NULL AND run_id != baseline_run_id GROUP BY ALL
