-- uses: aligned_series
WITH full_peaks AS (
    SELECT run_id, variable, i_id, max(value) AS full_peak, first(ts ORDER BY value DESC, ts) AS full_peak_time
    FROM ingest_solver_output GROUP BY run_id, variable, i_id
)
SELECT run_id, station_id, variable, max(sim) AS paired_peak, first(ts ORDER BY sim DESC, ts) AS paired_peak_time,
       full_peak, full_peak_time, full_peak - paired_peak AS loss,
       min(abs(epoch(ts - full_peak_time))) / 60 AS minutes_to_nearest_pair
FROM aligned_series JOIN match_stations USING (run_id, station_id) JOIN full_peaks USING (run_id, variable, i_id)
GROUP BY run_id, station_id, variable, full_peak, full_peak_time
