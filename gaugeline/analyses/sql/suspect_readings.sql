-- uses: ingest_observations
WITH compared AS (
    SELECT station_id, ts, value,
           if(ts - lag(ts) OVER along <= INTERVAL 3 HOUR, lag(value) OVER along, NULL) AS earlier,
           if(lead(ts) OVER along - ts <= INTERVAL 3 HOUR, lead(value) OVER along, NULL) AS later
    FROM ingest_observations WHERE variable = 'waterlevel'
    WINDOW along AS (PARTITION BY station_id ORDER BY ts)
), chained AS (
    SELECT *, sum(if(value = earlier, 0, 1)) OVER (PARTITION BY station_id ORDER BY ts) AS chain_no FROM compared
)
SELECT station_id, ts, value,
       CASE WHEN count(*) OVER (PARTITION BY station_id, chain_no) >= 12 THEN 'stuck'
            WHEN round(value - earlier, 6) > 1 AND round(value - later, 6) > 1 THEN 'spike'
            WHEN round(value - earlier, 6) < -1 AND round(value - later, 6) < -1 THEN 'spike' END AS kind
FROM chained QUALIFY kind IS NOT NULL
