-- uses: ingest_observations
WITH times AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, variable ORDER BY ts) AS time_no
    FROM (SELECT DISTINCT station_id, variable, ts FROM parsed_downloads WHERE ts IS NOT NULL)
), intervals AS (
    SELECT station_id, variable, lag(ts) OVER along AS gap_start, ts AS gap_end,
           date_diff('minute', gap_start, gap_end) AS gap_minutes, time_no - lag(time_no) OVER along - 1 AS blank_times
    FROM ingest_observations JOIN times USING (station_id, variable, ts)
    WINDOW along AS (PARTITION BY station_id, variable ORDER BY ts)
), usual AS (
    SELECT station_id, variable, first(gap_minutes ORDER BY uses DESC, gap_minutes) AS usual_step_minutes
    FROM (SELECT station_id, variable, gap_minutes, count(gap_minutes) AS uses FROM intervals GROUP BY ALL)
    GROUP BY station_id, variable
)
SELECT station_id, variable, gap_start, gap_end, gap_minutes, usual_step_minutes, blank_times
FROM intervals JOIN usual USING (station_id, variable) WHERE gap_minutes > 2 * usual_step_minutes
