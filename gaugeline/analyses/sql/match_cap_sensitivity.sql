-- uses: match_stations
SELECT run_id, cap_m, count(distance_m) AS candidates, count(*) FILTER (distance_m <= cap_m) AS matched,
       count(*) FILTER (distance_m <= cap_m) - count(i_id) AS gained,
       avg(distance_m) FILTER (distance_m <= cap_m) AS mean_distance_m
FROM (SELECT *, unnest([50, 100, 200, 500, 1000]) AS cap_m FROM match_stations)
GROUP BY run_id, cap_m
