-- uses: aligned_series, reference_levels
SELECT run_id, station_id, level_no, count(*) FILTER (seen AND modelled) AS hits,
       count(*) FILTER (seen AND NOT modelled) AS misses, count(*) FILTER (modelled AND NOT seen) AS false_alarms,
       count(*) FILTER (NOT seen AND NOT modelled) AS correct_negatives,
       hits / nullif(hits + misses + false_alarms, 0) AS csi,
       min(ts) FILTER (seen) AS obs_first_ts, min(ts) FILTER (modelled) AS sim_first_ts,
       epoch(sim_first_ts - obs_first_ts) / 3600 AS delay_hours
FROM (
    SELECT *, round(obs - level_m, 6) >= 0 AS seen, round(sim - level_m, 6) >= 0 AS modelled
    FROM aligned_series JOIN reference_levels USING (station_id) WHERE variable = 'waterlevel'
)
GROUP BY run_id, station_id, level_no
