-- DuckDB has no NFKC. This folds full-width ASCII and half-width katakana, the forms that station registers mix.
-- uses: match_stations
WITH nearest AS (
    SELECT m.run_id, m.station_id, m.river_name, s.river_name AS suggested_river, s.i_id,
           sqrt((s.x - p.x) ^ 2 + (s.y - p.y) ^ 2) AS away, max_distance_m
    FROM match_stations AS m
    JOIN resolve_run_sources AS src ON src.run_id = m.run_id AND variable = 'waterlevel'
    JOIN finite_sections AS s USING (catalog_path)
    JOIN project_stations AS p ON p.station_id = m.station_id AND p.crs = s.crs
    WHERE reason = 'river_not_in_network' AND s.river_name IS NOT NULL AND s.i_id IS NOT NULL AND away IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.run_id, m.station_id ORDER BY away, section_id) = 1
), folded AS (
    SELECT *, list_transform([river_name, suggested_river], lambda name: nfc_normalize(translate(
        regexp_replace(name, '[\s\pZ]', '', 'g'), wide || narrow_kana,
        plain || 'ヲァィゥェォャュョッーアイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワン'
              || chr(12441) || chr(12442)))) AS names
    FROM (
        SELECT *, array_to_string([chr(CAST(code AS INT)) FOR code IN range(65281, 65375)], '') AS wide,
               array_to_string([chr(CAST(code AS INT)) FOR code IN range(33, 127)], '') AS plain,
               array_to_string([chr(CAST(code AS INT)) FOR code IN range(65382, 65440)], '') AS narrow_kana
        FROM nearest
    )
)
SELECT run_id, station_id, river_name, suggested_river, i_id, away AS distance_m,
       coalesce(names[1] = names[2], false) AS spelling_only
FROM folded WHERE away <= max_distance_m
