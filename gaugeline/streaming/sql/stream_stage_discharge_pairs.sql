-- uses: ingest_observations
SELECT station_id, ts, h.value AS level_m, q.value AS discharge_m3s,
       greatest(h.retrieved_at, q.retrieved_at) AS completed_at
FROM ingest_observations AS h JOIN ingest_observations AS q USING (station_id, ts)
WHERE h.variable = 'waterlevel' AND q.variable = 'discharge'
