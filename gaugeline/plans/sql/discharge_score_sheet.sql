-- uses: printed_scores
SELECT run_id, row_no, station_id, station_name, river_name, coalesce(ltrim(shown['kp'], '+'), '-') AS kp,
       coalesce(ltrim(shown['distance'], '+'), '-') AS match_distance_m, CAST(n_points AS VARCHAR) AS n_points,
       coalesce(ltrim(shown['nse'], '+'), '-') AS nse, coalesce(ltrim(shown['kge'], '+'), '-') AS kge,
       coalesce(shown['pbias'], '-') AS pbias_percent, coalesce(ltrim(shown['peak'], '+'), '-') AS peak_diff_m,
       coalesce(shown['delay'], '-') AS peak_time_diff_hours, coalesce(shown['volume'], '-') AS volume_diff_percent,
       index_score, index_color
FROM printed_scores WHERE variable = 'discharge'
