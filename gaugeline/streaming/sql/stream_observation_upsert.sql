-- uses: ingest_observations
SELECT * FROM ingest_observations
