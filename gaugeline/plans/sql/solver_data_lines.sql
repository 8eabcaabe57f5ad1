-- The lines that begin with a plausible TIME.
SELECT file_path, line_no, line, make_timestamp(CAST(round(seconds * 1e6) AS BIGINT)) AS ts
FROM (
    SELECT *, split_part(line, ',', 1) AS cell,
           CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE) END AS seconds
    FROM solver_lines WHERE line_no > 2
)
WHERE seconds BETWEEN 0 AND 9e9
