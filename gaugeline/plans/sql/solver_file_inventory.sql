-- Counts and period of every solver file.
-- uses: solver_headers, solver_data_lines, solver_file_values
SELECT file_path, coalesce(labels, 0) AS series_count, coalesce(timed, 0) AS data_lines,
       body - data_lines AS skipped_lines, coalesce(times, 0) AS time_steps, sim_start, sim_end,
       time_steps * series_count - coalesce(readable, 0) AS missing_cells
FROM (SELECT file_path, count(*) FILTER (line_no > 2) AS body FROM solver_lines GROUP BY ALL)
LEFT JOIN (SELECT file_path, count(*) AS labels FROM solver_headers GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS readable FROM solver_file_values GROUP BY ALL) USING (file_path)
LEFT JOIN (
    SELECT file_path, count(*) AS timed, count(DISTINCT ts) AS times, min(ts) AS sim_start, max(ts) AS sim_end
    FROM solver_data_lines GROUP BY ALL
) USING (file_path)
