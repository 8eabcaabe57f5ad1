-- The alert levels that each station has, above its gauge zero.
-- uses: ingest_stations
SELECT * FROM (
    SELECT station_id, gauge_zero_m, unnest([1, 2, 3, 4, 5]) AS level_no,
           unnest([flood_watch_level_m, flood_advisory_level_m, evacuation_judgment_level_m, flood_danger_level_m,
                   design_high_water_level_m]) AS height_m
    FROM ingest_stations
) WHERE height_m IS NOT NULL
