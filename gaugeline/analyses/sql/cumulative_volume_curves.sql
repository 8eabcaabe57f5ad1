-- uses: aligned_series
WITH steps AS (
    SELECT *, (obs + lag(obs) OVER along) / 2 * epoch(ts - lag(ts) OVER along) AS obs_area,
           (sim + lag(sim) OVER along) / 2 * epoch(ts - lag(ts) OVER along) AS sim_area
    FROM aligned_series WHERE variable = 'discharge'
    WINDOW along AS (PARTITION BY run_id, station_id ORDER BY ts)
)
SELECT run_id, station_id, ts, coalesce(sum(obs_area) OVER so_far, 0) AS obs_volume_m3,
       coalesce(sum(sim_area) OVER so_far, 0) AS sim_volume_m3,
       100 * (sim_volume_m3 - obs_volume_m3) / nullif(obs_volume_m3, 0) AS volume_diff_percent
FROM steps WINDOW so_far AS (PARTITION BY run_id, station_id ORDER BY ts)
