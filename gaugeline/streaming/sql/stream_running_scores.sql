-- uses: series_metrics
SELECT run_id, station_id, n_points, rmse_m, bias_m, nse,
       CASE WHEN nse > 0.75 THEN 'Very good' WHEN nse > 0.65 THEN 'Good' WHEN nse > 0.5 THEN 'Satisfactory'
            WHEN nse IS NOT NULL THEN 'Unsatisfactory' ELSE 'No data' END AS index_score, last_ts
FROM series_metrics WHERE variable = 'waterlevel'
