-- uses: ingest_observations, alert_heights
SELECT station_id, ts, lag(stage, 1, 0) OVER (PARTITION BY station_id ORDER BY ts) AS previous_stage, stage, value
FROM (
    SELECT station_id, ts, value, max(if(value >= height_m, level_no, 0)) AS stage
    FROM ingest_observations JOIN alert_heights USING (station_id) WHERE variable = 'waterlevel' GROUP BY ALL
)
QUALIFY stage != previous_stage
