-- uses: aligned_series
WITH split AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, station_id, variable ORDER BY ts)
              <= 3 * count(*) OVER (PARTITION BY run_id, station_id, variable) // 4 AS trains
    FROM aligned_series
), fitted AS (
    SELECT run_id, station_id, variable, count(*) AS train_points, regr_slope(obs, sim) AS slope,
           regr_intercept(obs, sim) AS intercept
    FROM split WHERE trains GROUP BY ALL HAVING count(*) >= 12 AND min(sim) < max(sim)
)
SELECT run_id, station_id, variable, train_points, count(*) AS test_points, slope, intercept,
       sqrt(avg((sim - obs) ^ 2)) AS raw_rmse, sqrt(avg((intercept + slope * sim - obs) ^ 2)) AS corrected_rmse
FROM split JOIN fitted USING (run_id, station_id, variable) WHERE NOT trains GROUP BY ALL
