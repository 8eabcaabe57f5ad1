-- What became of each station's raw rows.
-- uses: parsed_downloads, ingest_observations
WITH raw AS (
    SELECT station_id, variable, count(*) AS raw_rows, count(ts) AS timed, count(DISTINCT ts) AS times,
           count(*) FILTER (coalesce(datetime, '') = '') AS no_time
    FROM parsed_downloads GROUP BY ALL
), loaded AS (
    SELECT station_id, variable, count(*) AS kept, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ingest_observations GROUP BY ALL
)
SELECT station_id, variable, station_id IN (SELECT station_id FROM stations) AS registered, raw_rows, no_time,
       raw_rows - timed - no_time AS bad_time, timed - times AS superseded, times - coalesce(kept, 0) AS no_value,
       coalesce(kept, 0) AS readings, first_ts, last_ts
FROM raw LEFT JOIN loaded USING (station_id, variable)
