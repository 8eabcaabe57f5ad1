-- Unweighted means over the stations with data.
-- uses: graded_stations
SELECT *,
       CASE WHEN nse > 0.75 THEN 'Very good' WHEN nse > 0.65 THEN 'Good' WHEN nse > 0.5 THEN 'Satisfactory'
            WHEN nse IS NOT NULL THEN 'Unsatisfactory' ELSE 'No data' END AS index_score,
       CASE WHEN nse > 0.75 THEN '#63be7b' WHEN nse > 0.65 THEN '#b7e1a1' WHEN nse > 0.5 THEN '#ffeb84'
            WHEN nse IS NOT NULL THEN '#f4777f' ELSE '#d9d9d9' END AS index_color
FROM (
    SELECT run_id, variable, count(*) FILTER (n_points > 0) AS stations_with_data,
           CAST(sum(n_points) AS BIGINT) AS n_points, avg(match_distance_m) FILTER (n_points > 0) AS match_distance_m,
           avg(rmse_m) FILTER (variable = 'waterlevel') AS rmse_m,
           avg(bias_m) FILTER (variable = 'waterlevel') AS bias_m,
           avg(nse) AS nse, avg(kge) FILTER (variable = 'discharge') AS kge,
           avg(pbias_percent) FILTER (variable = 'discharge') AS pbias_percent,
           avg(peak_diff_m) AS peak_diff_m, avg(peak_time_diff_hours) AS peak_time_diff_hours,
           avg(volume_diff_percent) FILTER (variable = 'discharge') AS volume_diff_percent
    FROM graded_stations GROUP BY run_id, variable
)
