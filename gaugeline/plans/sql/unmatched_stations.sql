-- uses: run_errors
SELECT run_id, station_id, station_name, river_name, reason, distance_m AS nearest_distance_m
FROM match_stations
WHERE NOT matched
  AND run_id NOT IN (SELECT run_id FROM run_errors WHERE variable = 'waterlevel' AND check_name != 'no_matches')
