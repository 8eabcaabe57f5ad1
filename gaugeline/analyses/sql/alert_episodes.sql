-- uses: ingest_observations, alert_heights
WITH marked AS (
    SELECT *, value < height_m
              OR ts - lag(ts) OVER (PARTITION BY station_id, level_no ORDER BY ts) > INTERVAL 3 HOUR AS breaks
    FROM ingest_observations JOIN alert_heights USING (station_id) WHERE variable = 'waterlevel'
), numbered AS (
    SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY station_id, level_no ORDER BY ts) AS spell FROM marked
)
SELECT station_id, level_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(value) AS peak_m,
       first(ts ORDER BY value DESC, ts) AS peak_ts
FROM numbered WHERE value >= height_m GROUP BY station_id, level_no, spell
