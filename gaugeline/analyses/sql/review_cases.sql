-- Each provisional value with what the review made of it.
-- uses: parsed_downloads
WITH picked AS (
    FROM parsed_downloads WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, variable, ts, is_provisional
                               ORDER BY retrieved_at DESC, value DESC NULLS LAST) = 1
)
SELECT station_id, variable, ts, p.value, f.value - p.value AS change,
       CASE WHEN f.retrieved_at IS NULL THEN 'pending' WHEN f.value IS NULL THEN 'withdrawn'
            WHEN f.value = p.value THEN 'confirmed' ELSE 'changed' END AS outcome
FROM (FROM picked WHERE is_provisional AND value IS NOT NULL) AS p
LEFT JOIN (FROM picked WHERE NOT is_provisional) AS f USING (station_id, variable, ts)
