-- uses: station_scores
SELECT variable, ['river', 'water_system', NULL, 'all'][grouping(s.water_system, s.river_name) + 1] AS scope,
       coalesce(s.water_system, '') AS water_system, coalesce(s.river_name, '') AS river_name,
       count(DISTINCT run_id) AS runs, count(DISTINCT station_id) AS stations,
       count(*) FILTER (index_score = 'Very good') AS very_good, count(*) FILTER (index_score = 'Good') AS good,
       count(*) FILTER (index_score = 'Satisfactory') AS satisfactory,
       count(*) FILTER (index_score = 'Unsatisfactory') AS unsatisfactory,
       count(*) FILTER (index_score = 'No data') AS no_data, median(nse) AS median_nse
FROM station_scores JOIN stations AS s USING (station_id)
GROUP BY variable, ROLLUP (s.water_system, s.river_name)
