-- The efficiencies of the runs that belong to a study.
-- uses: station_scores
SELECT s.*, study FROM station_scores AS s JOIN model_runs USING (run_id) WHERE nse IS NOT NULL AND study IS NOT NULL
