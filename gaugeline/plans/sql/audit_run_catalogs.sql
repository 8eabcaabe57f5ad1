-- What is wrong with each section of each ready run, and the solver columns that have no section.
-- uses: resolve_run_sources, solver_headers
WITH files AS (
    SELECT run_id, variable, file_path, catalog_path FROM resolve_run_sources
    WHERE state = 'ready'
      AND run_id IN (SELECT run_id FROM resolve_run_sources WHERE variable = 'waterlevel' AND state = 'ready')
), sections AS (
    SELECT * FROM files
    JOIN (
        SELECT *, count(i_id) OVER (PARTITION BY catalog_path, i_id) AS sharers FROM cross_sections
    ) USING (catalog_path)
), faults AS (
    SELECT run_id, variable, section_id, i_id, crs, unnest([
        if(crs IS NULL OR crs NOT IN (SELECT crs FROM crs_params), 'unknown_crs', NULL),
        if(isfinite(x) AND isfinite(y), NULL, 'no_position'),
        if(river_name IS NULL, 'no_river_name', NULL),
        if(i_id IS NULL, 'no_i_id', NULL),
        if(sharers > 1, 'shared_i_id', NULL)]) AS finding
    FROM sections WHERE variable = 'waterlevel'
    UNION ALL
    SELECT run_id, variable, section_id, i_id, crs, 'no_series'
    FROM sections ANTI JOIN solver_headers USING (file_path, i_id) WHERE i_id IS NOT NULL
), found AS (
    SELECT * FROM faults WHERE finding IS NOT NULL
)
SELECT run_id, variable, finding, section_id AS subject, i_id, crs FROM found
UNION ALL
SELECT run_id, variable, 'ok', section_id, i_id, crs
FROM sections ANTI JOIN found USING (run_id, section_id) WHERE variable = 'waterlevel'
UNION ALL
SELECT run_id, variable, 'no_section', i_id, i_id, NULL
FROM files JOIN solver_headers USING (file_path) ANTI JOIN cross_sections USING (catalog_path, i_id)
