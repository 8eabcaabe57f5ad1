-- The leftmost place of each section label in each file's header.
SELECT file_path, CAST(trim(cell) AS BIGINT) AS i_id, min(place) AS place
FROM (
    SELECT file_path, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM (SELECT file_path, string_split(line, ',') AS cells FROM solver_lines WHERE line_no = 2)
)
WHERE place > 1 AND regexp_full_match(cell, ' *\d{1,18} *')
GROUP BY ALL
