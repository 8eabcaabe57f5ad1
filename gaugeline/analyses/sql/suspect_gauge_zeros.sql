-- uses: waterlevel_comparison
SELECT station_id, count(*) AS runs, median(excess) AS offset_m,
       min(excess) AS min_excess_m, max(excess) AS max_excess_m,
       gauge_zero_m + offset_m AS suggested_zero_m, runs >= 2 AND round(abs(offset_m), 6) > 0.8 AS suspect
FROM (
    SELECT station_id, bias_m - median(bias_m) OVER (PARTITION BY run_id) AS excess
    FROM waterlevel_comparison WHERE n_points >= 10 QUALIFY count(*) OVER (PARTITION BY run_id) >= 3
) JOIN ingest_stations USING (station_id)
GROUP BY station_id, gauge_zero_m
