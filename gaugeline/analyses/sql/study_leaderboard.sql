-- uses: study_scores
SELECT study, variable, run_id, count(*) FILTER (common) AS common_stations, avg(nse) FILTER (common) AS mean_nse,
       avg(rmse_m) FILTER (common) AS mean_rmse,
       CAST(row_number() OVER (PARTITION BY study, variable ORDER BY round(mean_nse, 9) DESC, run_id) AS INT) AS place
FROM (
    SELECT *, count(*) OVER (PARTITION BY study, variable, station_id)
              = count(DISTINCT run_id) OVER (PARTITION BY study, variable) AS common
    FROM study_scores
)
GROUP BY study, variable, run_id
