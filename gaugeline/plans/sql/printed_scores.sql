-- Station and overall rows with their numbers as signed text in the map "shown"; the overall row has no station.
-- uses: graded_stations, overall_summary
WITH sheet_rows AS (
    SELECT * FROM graded_stations
    UNION ALL BY NAME
    SELECT *, '全体 (平均)' AS station_name, if(stations_with_data = 0, '-', stations_with_data || '観測所') AS river_name
    FROM overall_summary
)
SELECT run_id, variable, station_id, coalesce(station_name, '') AS station_name, coalesce(river_name, '') AS river_name,
       n_points, index_score, index_color,
       CAST(row_number() OVER (PARTITION BY run_id, variable
                               ORDER BY station_id IS NULL, round(nse, 9) DESC NULLS LAST, station_id
       ) AS INT) AS row_no,
       map(['kp', 'distance', 'rmse', 'bias', 'nse', 'kge', 'pbias', 'peak', 'delay', 'volume'], list_transform(
           list_zip([kp, match_distance_m, rmse_m, bias_m, nse, kge, pbias_percent, peak_diff_m, peak_time_diff_hours,
                     volume_diff_percent], [1, 0, 2, 2, 2, 2, 1, 2, 1, 1]),
           lambda cell: if(round(cell[1] * 1e9) < 0, '-', '+') || printf(
               '%.' || cell[2] || 'f', round_even(abs(round(cell[1] * 1e9)) / 10 ^ (9 - cell[2]), 0) / 10 ^ cell[2])
       )) AS shown
FROM sheet_rows
