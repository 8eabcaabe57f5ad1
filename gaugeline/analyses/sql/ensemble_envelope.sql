-- uses: ensemble_members
SELECT study, station_id, variable, ts, count(*) AS members, obs, min(sim) AS sim_min, avg(sim) AS sim_mean,
       median(sim) AS sim_median, max(sim) AS sim_max, count(*) FILTER (round(sim - obs, 6) < 0) AS members_below,
       bool_or(round(sim - obs, 6) <= 0) AND bool_or(round(sim - obs, 6) >= 0) AS inside
FROM ensemble_members GROUP BY study, station_id, variable, ts, obs
