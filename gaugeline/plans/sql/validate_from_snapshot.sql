-- A snapshot that has taken in every download gives the outcomes that the downloads themselves give.
-- uses: validate_runs
SELECT * FROM validate_runs
