-- Every compared station with all metrics and its grade.
-- uses: compared_stations, series_metrics
SELECT run_id, variable, station_id, station_name, river_name, river_code, kp, i_id, distance_m AS match_distance_m,
       coalesce(n_points, 0) AS n_points, m.* EXCLUDE (run_id, station_id, variable, last_ts, n_points),
       CASE WHEN nse > 0.75 THEN 'Very good' WHEN nse > 0.65 THEN 'Good' WHEN nse > 0.5 THEN 'Satisfactory'
            WHEN nse IS NOT NULL THEN 'Unsatisfactory' ELSE 'No data' END AS index_score,
       CASE WHEN nse > 0.75 THEN '#63be7b' WHEN nse > 0.65 THEN '#b7e1a1' WHEN nse > 0.5 THEN '#ffeb84'
            WHEN nse IS NOT NULL THEN '#f4777f' ELSE '#d9d9d9' END AS index_color
FROM compared_stations LEFT JOIN series_metrics AS m USING (run_id, station_id, variable)
