-- The register with its numbers parsed.
WITH numbers AS (
    SELECT *, list_transform(
        [latitude_wgs84, longitude_wgs84, detail_gauge_zero_m, flood_watch_level_m, flood_advisory_level_m,
         evacuation_judgment_level_m, flood_danger_level_m, design_high_water_level_m],
        lambda cell: CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                           AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END
    ) AS parsed
    FROM stations
)
SELECT station_id, station_name, river_name, water_system,
       parsed[1] AS lat, parsed[2] AS lon, parsed[3] AS gauge_zero_m,
       coalesce(regexp_full_match(is_active, '(?i)[\s\pZ]*true[\s\pZ]*'), false) AS is_active,
       parsed[4] AS flood_watch_level_m, parsed[5] AS flood_advisory_level_m,
       parsed[6] AS evacuation_judgment_level_m, parsed[7] AS flood_danger_level_m,
       parsed[8] AS design_high_water_level_m
FROM numbers
