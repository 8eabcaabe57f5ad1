-- uses: study_scores
SELECT a.run_id AS run_a, b.run_id AS run_b, variable, study, count(*) AS stations,
       count(*) FILTER (b.nse - a.nse > 0.01) AS improved, count(*) FILTER (b.nse - a.nse < -0.01) AS worsened,
       count(*) - improved - worsened AS unchanged, avg(b.nse - a.nse) AS mean_gain,
       median(b.nse - a.nse) AS median_gain, count(*) FILTER (a.index_score != b.index_score) AS grade_changes
FROM study_scores AS a JOIN study_scores AS b USING (study, variable, station_id)
WHERE a.run_id < b.run_id GROUP BY run_a, run_b, variable, study
