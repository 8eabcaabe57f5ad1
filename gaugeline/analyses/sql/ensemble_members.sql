-- The pairs of all observations that several runs of a study cover.
-- uses: aligned_series
SELECT study, p.* FROM aligned_series AS p JOIN model_runs USING (run_id) WHERE study IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY study, station_id, variable, ts) > 1
