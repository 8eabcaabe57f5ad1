-- The codes of each river name.
SELECT catalog_path, river_name, count(*) AS sections,
       count(DISTINCT code) + CAST(bool_or(code IS NULL) AS BIGINT) AS code_count,
       code_count > 1 AS ambiguous,
       coalesce(string_agg(DISTINCT code, ',' ORDER BY code), '') AS codes,
       if(ambiguous, NULL, max(code)) AS river_code
FROM (SELECT * RENAME (river_code AS code) FROM cross_sections)
WHERE river_name IS NOT NULL
GROUP BY catalog_path, river_name
