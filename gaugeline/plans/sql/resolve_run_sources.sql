-- Each run's files and catalog. A path is folded part by part, starting from '/' or, if relative, from './'.
WITH named AS (
    SELECT run_id, result_dir, max_distance_m,
           unnest(['waterlevel', 'discharge']) AS variable, unnest([waterlevel_csv, discharge_csv]) AS name
    FROM model_runs
), joined_files AS (
    SELECT *, CASE WHEN name = '' THEN NULL WHEN name LIKE '/%' OR result_dir = '' THEN name
                   ELSE result_dir || '/' || name END AS path
    FROM named
), files AS (
    SELECT run_id, variable, max_distance_m,
           regexp_replace(list_reduce(string_split(path, '/'), lambda done, part: CASE
               WHEN part IN ('', '.') OR (part = '..' AND done = '/') THEN done
               WHEN part = '..' AND done != './' AND done NOT LIKE '%/../' THEN regexp_replace(done, '[^/]+/$', '')
               ELSE done || part || '/' END, if(path LIKE '/%', '/', './')), '^(\./)?(.+)/$', '\2') AS file_path
    FROM joined_files
), joined_catalogs AS (
    SELECT run_id, nullif(regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS pointer,
           if(pointer LIKE '/%', pointer, regexp_replace(file_path, '[^/]*$', '') || pointer) AS path
    FROM files JOIN solver_lines USING (file_path)
    WHERE variable = 'waterlevel' AND line_no = 1
), catalogs AS (
    SELECT run_id,
           regexp_replace(list_reduce(string_split(path, '/'), lambda done, part: CASE
               WHEN part IN ('', '.') OR (part = '..' AND done = '/') THEN done
               WHEN part = '..' AND done != './' AND done NOT LIKE '%/../' THEN regexp_replace(done, '[^/]+/$', '')
               ELSE done || part || '/' END, if(path LIKE '/%', '/', './')), '^(\./)?(.+)/$', '\2') AS catalog_path
    FROM joined_catalogs
)
SELECT run_id, variable, file_path, catalog_path,
       CASE WHEN variable = 'discharge' AND file_path IS NULL THEN 'not_configured'
            WHEN (file_path IN (SELECT file_path FROM solver_lines)) IS NOT true THEN 'file_missing'
            WHEN variable = 'waterlevel' AND (catalog_path IN (SELECT catalog_path FROM cross_sections)) IS NOT true
                THEN 'catalog_missing'
            ELSE 'ready' END AS state,
       if(isfinite(max_distance_m), max_distance_m, 200) AS max_distance_m
FROM files LEFT JOIN catalogs USING (run_id)
