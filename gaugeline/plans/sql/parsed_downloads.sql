-- Every raw observation row with its time and number, null where unreadable.
SELECT *,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(datetime, '%Y-%m-%d %H:%M') END AS ts,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value
FROM (
    SELECT 'obs_levels' AS source, 'waterlevel' AS variable, * RENAME (water_level_m AS cell) FROM obs_levels
    UNION ALL BY NAME
    SELECT 'obs_discharges' AS source, 'discharge' AS variable, * RENAME (discharge_m3s AS cell) FROM obs_discharges
)
