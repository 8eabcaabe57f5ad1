-- The error metrics of every series with pairs.
-- uses: aligned_series
WITH steps AS (
    SELECT *, avg(obs) OVER (PARTITION BY run_id, station_id, variable) AS obs_mean,
           (obs + lag(obs) OVER along) / 2 * epoch(ts - lag(ts) OVER along) AS obs_area,
           (sim + lag(sim) OVER along) / 2 * epoch(ts - lag(ts) OVER along) AS sim_area
    FROM aligned_series WINDOW along AS (PARTITION BY run_id, station_id, variable ORDER BY ts)
)
SELECT run_id, station_id, variable, max(ts) AS last_ts, count(*) AS n_points,
       sqrt(avg((sim - obs) ^ 2)) AS rmse_m, avg(abs(sim - obs)) AS mae_m, avg(sim - obs) AS bias_m,
       if(min(obs) < max(obs), 1 - sum((sim - obs) ^ 2) / nullif(sum((obs - obs_mean) ^ 2), 0), NULL) AS nse,
       if(min(obs) < max(obs) AND min(sim) < max(sim),
          1 - sqrt((corr(obs, sim) - 1) ^ 2 + (stddev_samp(sim) / nullif(stddev_samp(obs), 0) - 1) ^ 2
                   + (avg(sim) / nullif(avg(obs), 0) - 1) ^ 2), NULL) AS kge,
       100 * sum(obs - sim) / nullif(sum(obs), 0) AS pbias_percent,
       max(obs) AS obs_peak_m, first(ts ORDER BY obs DESC, ts) AS obs_peak_time,
       max(sim) AS sim_peak_m, first(ts ORDER BY sim DESC, ts) AS sim_peak_time,
       sim_peak_m - obs_peak_m AS peak_diff_m, epoch(sim_peak_time - obs_peak_time) / 3600 AS peak_time_diff_hours,
       sum(obs_area) AS obs_volume_m3, sum(sim_area) AS sim_volume_m3,
       100 * (sim_volume_m3 - obs_volume_m3) / nullif(obs_volume_m3, 0) AS volume_diff_percent
FROM steps GROUP BY run_id, station_id, variable
