-- Each run's solver values.
-- uses: resolve_run_sources, solver_file_values
SELECT run_id, variable, i_id, ts, value FROM resolve_run_sources JOIN solver_file_values USING (file_path)
