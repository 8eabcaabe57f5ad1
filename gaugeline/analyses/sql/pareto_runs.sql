-- uses: overall_summary
WITH rated AS (
    SELECT run_id, study, w.rmse_m AS level_rmse_m, d.kge AS discharge_kge,
           abs(d.volume_diff_percent) AS abs_volume_diff_percent,
           round(level_rmse_m, 9) AS x, -round(discharge_kge, 9) AS y, round(abs_volume_diff_percent, 9) AS z
    FROM model_runs JOIN overall_summary AS w USING (run_id) JOIN overall_summary AS d USING (run_id)
    WHERE w.variable = 'waterlevel' AND d.variable = 'discharge' AND study IS NOT NULL AND x + y + z IS NOT NULL
), counted AS (
    SELECT * EXCLUDE (x, y, z), (
        SELECT count(*) FROM rated AS b
        WHERE b.study = a.study AND b.x <= a.x AND b.y <= a.y AND b.z <= a.z AND (b.x < a.x OR b.y < a.y OR b.z < a.z)
    ) AS dominated_by
    FROM rated AS a
)
SELECT *, dominated_by = 0 AS on_front FROM counted
