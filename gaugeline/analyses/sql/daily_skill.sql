-- uses: aligned_series
SELECT run_id, station_id, variable, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day_start, count(*) AS n_points,
       sqrt(avg((sim - obs) ^ 2)) AS rmse, avg(sim - obs) AS bias,
       if(min(obs) < max(obs), 1 - avg((sim - obs) ^ 2) / nullif(var_pop(obs), 0), NULL) AS nse,
       max(sim) - max(obs) AS peak_diff
FROM aligned_series GROUP BY run_id, station_id, variable, day_start
