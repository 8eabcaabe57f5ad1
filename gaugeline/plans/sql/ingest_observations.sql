-- The latest download of each time, unless it has no value.
-- uses: parsed_downloads
SELECT station_id, variable, ts, value, retrieved_at
FROM parsed_downloads
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, variable, ts ORDER BY retrieved_at DESC, value DESC NULLS LAST) = 1
    AND value IS NOT NULL
