-- uses: ensemble_envelope
WITH scored AS (
    SELECT study, station_id, variable, ts, var_pop(a.sim) AS variance,
           avg(abs(a.sim - a.obs)) - avg(abs(a.sim - b.sim)) / 2 AS score
    FROM ensemble_members AS a JOIN ensemble_members AS b USING (study, station_id, variable, ts)
    GROUP BY study, station_id, variable, ts
)
SELECT study, station_id, variable, count(*) AS n_times, avg(if(inside, 1, 0)) AS coverage,
       sqrt(avg((sim_mean - obs) ^ 2)) AS mean_rmse, sqrt(avg(variance)) AS spread, avg(score) AS crps
FROM ensemble_envelope JOIN scored USING (study, station_id, variable, ts) GROUP BY study, station_id, variable
