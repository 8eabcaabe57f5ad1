-- uses: study_scores
SELECT study, station_id, variable, len(ranked) AS runs, ranked[1].run_id AS best_run_id, ranked[1].nse AS best_nse,
       ranked[1].index_score AS best_score, ranked[2].run_id AS second_run_id, ranked[2].nse AS second_nse,
       ranked[-1].nse AS worst_nse
FROM (
    SELECT study, station_id, variable,
           list(struct_pack(run_id, nse, index_score) ORDER BY round(nse, 9) DESC, run_id) AS ranked
    FROM study_scores GROUP BY study, station_id, variable
)
