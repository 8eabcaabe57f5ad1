-- Each station against every section of its river; the nearest wins.
-- uses: ingest_stations, resolve_run_sources, river_code_map, project_stations, finite_sections
WITH candidates AS (
    SELECT s.*, p.station_id, sqrt((s.x - p.x) ^ 2 + (s.y - p.y) ^ 2) AS distance_m
    FROM project_stations AS p JOIN ingest_stations USING (station_id) JOIN finite_sections AS s USING (river_name, crs)
    WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.i_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY catalog_path, station_id ORDER BY distance_m, section_id) = 1
), judged AS (
    SELECT run_id, st.station_id, station_name, st.river_name, c.* EXCLUDE (station_id, river_name),
           CASE WHEN (abs(lat) < 90 AND abs(lon) <= 180) IS NOT true THEN 'no_coordinates'
                WHEN distance_m IS NULL THEN 'river_not_in_network'
                WHEN distance_m > src.max_distance_m THEN 'no_cross_section_within_max_distance' END AS reason
    FROM resolve_run_sources AS src JOIN model_runs USING (run_id) JOIN ingest_stations AS st USING (water_system)
    LEFT JOIN candidates AS c ON c.catalog_path = src.catalog_path AND c.station_id = st.station_id
    WHERE variable = 'waterlevel' AND state = 'ready'
      AND src.catalog_path NOT IN (SELECT catalog_path FROM river_code_map WHERE ambiguous)
)
SELECT run_id, station_id, station_name, river_name, reason IS NULL AS matched, reason, distance_m,
       if(reason IS NULL, river_code, NULL) AS river_code, if(reason IS NULL, kp, NULL) AS kp,
       if(reason IS NULL, i_id, NULL) AS i_id, if(reason IS NULL, x, NULL) AS x, if(reason IS NULL, y, NULL) AS y,
       if(reason IS NULL, crs, NULL) AS crs
FROM judged
