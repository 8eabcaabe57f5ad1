-- uses: aligned_series
SELECT run_id, station_id, ts, sim - obs AS error_m, count(*) OVER recent AS window_points,
       avg(sim - obs) OVER recent AS window_bias_m, sqrt(avg((sim - obs) ^ 2) OVER recent) AS window_rmse_m
FROM aligned_series WHERE variable = 'waterlevel'
WINDOW recent AS (PARTITION BY run_id, station_id ORDER BY ts RANGE INTERVAL '5:59:59' PRECEDING)
