-- The errors that stop a run or its discharge.
-- uses: match_stations, solver_headers, solver_data_lines, parsed_downloads
WITH set_up AS (
    SELECT run_id, catalog_path,
           CASE WHEN state != 'ready' THEN state
                WHEN (water_system IN (SELECT water_system FROM stations)) IS NOT true THEN 'no_stations'
                WHEN catalog_path IN (SELECT catalog_path FROM river_code_map WHERE ambiguous) THEN 'ambiguous_river'
                WHEN run_id NOT IN (SELECT run_id FROM match_stations WHERE matched) THEN 'no_matches' END AS check_name
    FROM resolve_run_sources JOIN model_runs USING (run_id) WHERE variable = 'waterlevel'
), compared AS (
    SELECT run_id, variable, file_path, station_id, i_id, gauge_zero_m
    FROM match_stations JOIN resolve_run_sources USING (run_id) JOIN ingest_stations USING (station_id)
    WHERE matched AND state = 'ready'
), in_series AS (
    SELECT run_id, variable, 'section_not_in_series' AS check_name, station_id AS subject
    FROM compared ANTI JOIN solver_headers USING (file_path, i_id)
    UNION
    SELECT run_id, variable, 'repeated_time', '' FROM compared
    WHERE file_path IN (SELECT file_path FROM solver_data_lines GROUP BY file_path, ts HAVING count(*) > 1)
    UNION
    SELECT run_id, variable, 'bad_datetime', station_id
    FROM compared SEMI JOIN (FROM parsed_downloads WHERE ts IS NULL AND datetime != '') USING (station_id, variable)
    WHERE variable = 'discharge' OR gauge_zero_m IS NOT NULL
)
SELECT run_id, 'waterlevel' AS variable, check_name, coalesce(river_name, '') AS subject
FROM set_up LEFT JOIN river_code_map AS m
    ON m.catalog_path = set_up.catalog_path AND ambiguous AND check_name = 'ambiguous_river'
WHERE check_name IS NOT NULL
UNION ALL
SELECT * FROM in_series
WHERE variable = 'waterlevel' OR run_id NOT IN (SELECT run_id FROM in_series WHERE variable = 'waterlevel')
