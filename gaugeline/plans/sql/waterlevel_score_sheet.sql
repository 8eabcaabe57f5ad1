-- uses: printed_scores
SELECT run_id, row_no, station_id, station_name, river_name, coalesce(ltrim(shown['kp'], '+'), '-') AS kp,
       coalesce(ltrim(shown['distance'], '+'), '-') AS match_distance_m, CAST(n_points AS VARCHAR) AS n_points,
       coalesce(ltrim(shown['rmse'], '+'), '-') AS rmse_m, coalesce(shown['bias'], '-') AS bias_m,
       coalesce(ltrim(shown['peak'], '+'), '-') AS peak_diff_m, coalesce(shown['delay'], '-') AS peak_time_diff_hours,
       coalesce(ltrim(shown['nse'], '+'), '-') AS nse, index_score, index_color
FROM printed_scores WHERE variable = 'waterlevel'
