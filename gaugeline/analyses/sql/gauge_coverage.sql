-- uses: match_stations
WITH rivers AS (
    SELECT run_id, river_name, count(*) AS sections, min(kp) AS low, max(kp) AS high
    FROM resolve_run_sources JOIN finite_sections USING (catalog_path)
    WHERE variable = 'waterlevel' AND river_name IS NOT NULL AND run_id IN (SELECT run_id FROM match_stations)
    GROUP BY ALL
), marks AS (
    SELECT run_id, river_name, unnest([low, high]) AS kp, NULL AS i_id FROM rivers
    UNION ALL
    SELECT run_id, river_name, kp, i_id FROM match_stations WHERE matched
), stretches AS (
    SELECT *, kp - lag(kp) OVER (PARTITION BY run_id, river_name ORDER BY kp) AS stretch FROM marks
)
SELECT run_id, river_name, sections, count(i_id) AS gauges, count(DISTINCT i_id) AS gauged_sections,
       high - low AS length_km, max(stretch) AS longest_ungauged_km
FROM rivers JOIN stretches USING (run_id, river_name) GROUP BY ALL
