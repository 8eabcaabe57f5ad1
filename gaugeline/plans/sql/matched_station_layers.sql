-- The gauge and its section as two points.
-- uses: waterlevel_comparison
SELECT run_id, unnest(['stations', 'matched_cross_sections']) AS layer, station_id, c.station_name, c.river_name,
       water_system, c.river_code, c.kp, c.i_id, match_distance_m AS match_dist_m, gauge_zero_m, n_points,
       n_points > 0 AS used_in_cmp, rmse_m, nse, bias_m,
       unnest([lon, m.x]) AS x, unnest([lat, m.y]) AS y, unnest(['EPSG:4326', m.crs]) AS crs
FROM waterlevel_comparison AS c
JOIN match_stations AS m USING (run_id, station_id)
JOIN ingest_stations USING (station_id)
