-- The readable cells of the last line of each time.
-- uses: solver_headers, solver_data_lines
WITH latest AS (
    SELECT file_path, ts, string_split(arg_max(line, line_no), ',') AS cells FROM solver_data_lines GROUP BY ALL
), single_cells AS (
    SELECT file_path, ts, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM latest
)
SELECT file_path, i_id, ts,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value
FROM single_cells JOIN solver_headers USING (file_path, place)
WHERE value IS NOT NULL
