-- uses: ingest_observations
SELECT station_id, window_start, count(*) AS readings, min(value) AS min_m, avg(value) AS mean_m, max(value) AS max_m,
       arg_max(value, ts) - arg_min(value, ts) AS rise_m
FROM (
    SELECT *, time_bucket(INTERVAL 3 HOUR, ts) - to_hours(unnest([0, 3])) AS window_start
    FROM ingest_observations WHERE variable = 'waterlevel'
)
GROUP BY station_id, window_start
