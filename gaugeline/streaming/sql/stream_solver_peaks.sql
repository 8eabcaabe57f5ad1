-- uses: solver_file_values
SELECT file_path, i_id, count(*) AS value_count, max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_ts,
       max(ts) AS last_ts, arg_max(value, ts) AS last_value
FROM solver_file_values GROUP BY file_path, i_id
