-- uses: aligned_series, reference_levels
SELECT run_id, stage, limb, count(*) AS n_points, count(DISTINCT station_id) AS stations, avg(sim - obs) AS bias_m,
       sqrt(avg((sim - obs) ^ 2)) AS rmse_m, max(abs(sim - obs)) AS max_abs_error_m
FROM (
    SELECT *,
           CASE sign(obs - lag(obs) OVER (PARTITION BY run_id, station_id ORDER BY ts))
               WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'steady' ELSE 'unknown' END AS limb,
           (SELECT coalesce(max(level_no), 0) FROM reference_levels AS l
            WHERE l.station_id = p.station_id AND level_m <= obs) AS stage
    FROM aligned_series AS p WHERE variable = 'waterlevel'
)
GROUP BY run_id, stage, limb
