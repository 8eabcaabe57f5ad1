-- uses: overall_summary, validate_runs, solver_file_inventory
SELECT run_id, variable, event_name, sim_start, sim_end, time_steps, sections, stations, matched, unmatched,
       stations_with_data, rmse_m, nse, kge, index_score
FROM overall_summary
JOIN model_runs USING (run_id)
JOIN validate_runs USING (run_id)
JOIN resolve_run_sources USING (run_id, variable)
JOIN solver_file_inventory USING (file_path)
JOIN (SELECT catalog_path, count(*) AS sections FROM cross_sections GROUP BY ALL) USING (catalog_path)
