-- uses: aligned_series
SELECT run_id, station_id, variable, n_points, covariance / nullif(obs_sd * sim_sd, 0) AS r,
       sim_sd / nullif(obs_sd, 0) AS alpha, sim_mean / nullif(obs_mean, 0) AS beta, mse,
       (sim_mean - obs_mean) ^ 2 AS offset_part, (sim_sd - obs_sd) ^ 2 AS amplitude_part,
       if(r IS NULL, 0, 2 * (sim_sd * obs_sd - covariance)) AS timing_part
FROM (
    SELECT run_id, station_id, variable, count(*) AS n_points, avg(obs) AS obs_mean, avg(sim) AS sim_mean,
           if(min(obs) = max(obs), 0, stddev_pop(obs)) AS obs_sd, if(min(sim) = max(sim), 0, stddev_pop(sim)) AS sim_sd,
           covar_pop(obs, sim) AS covariance, avg((sim - obs) ^ 2) AS mse
    FROM aligned_series GROUP BY run_id, station_id, variable
)
