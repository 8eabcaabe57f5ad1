-- Times with several raw rows.
-- uses: parsed_downloads, solver_data_lines
SELECT source, station_id AS subject, ts, count(*) AS copies,
       count(DISTINCT value) + CAST(bool_or(value IS NULL) AS BIGINT) AS variants
FROM parsed_downloads WHERE ts IS NOT NULL GROUP BY source, station_id, ts HAVING copies > 1
UNION ALL
SELECT 'solver_lines', file_path, ts, count(*), count(DISTINCT line)
FROM solver_data_lines GROUP BY file_path, ts HAVING count(*) > 1
