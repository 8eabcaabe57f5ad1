-- The readings that differ between the downloads before 2021 and all downloads.
-- uses: parsed_downloads, ingest_observations
WITH earlier AS (
    SELECT station_id, variable, ts, value
    FROM parsed_downloads
    WHERE ts IS NOT NULL AND retrieved_at < TIMESTAMP '2021-01-01'
    QUALIFY row_number() OVER (PARTITION BY station_id, variable, ts
                               ORDER BY retrieved_at DESC, value DESC NULLS LAST) = 1
)
SELECT station_id, variable, ts,
       CASE WHEN earlier.value IS NULL THEN 'insert' WHEN later.value IS NULL THEN 'delete' ELSE 'update' END AS action,
       earlier.value AS old_value, later.value AS new_value
FROM earlier FULL JOIN ingest_observations AS later USING (station_id, variable, ts)
WHERE earlier.value IS DISTINCT FROM later.value
