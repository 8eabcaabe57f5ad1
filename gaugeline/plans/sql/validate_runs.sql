-- How each run ended.
-- uses: overall_summary
SELECT run_id, if(failed IS NULL, 'ok', 'failed') AS status, if(failed IS NULL, 0, 1) AS exit_code,
       coalesce(listed, 0) AS stations, coalesce(tied, 0) AS matched, coalesce(listed - tied, 0) AS unmatched,
       coalesce(w.stations_with_data, 0) AS level_stations, w.rmse_m AS level_rmse_m, w.nse AS level_nse,
       w.index_score AS level_score,
       CASE WHEN failed = 'waterlevel' THEN 'not_reached' WHEN state != 'ready' THEN state
            WHEN failed = 'discharge' THEN 'failed' ELSE 'done' END AS discharge_state,
       coalesce(d.stations_with_data, 0) AS discharge_stations, d.nse AS discharge_nse, d.kge AS discharge_kge
FROM (SELECT run_id, state FROM resolve_run_sources WHERE variable = 'discharge')
LEFT JOIN (SELECT run_id, max(variable) AS failed FROM run_errors GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS listed, count(i_id) AS tied FROM match_stations GROUP BY ALL) USING (run_id)
LEFT JOIN (FROM overall_summary WHERE variable = 'waterlevel') AS w USING (run_id)
LEFT JOIN (FROM overall_summary WHERE variable = 'discharge') AS d USING (run_id)
