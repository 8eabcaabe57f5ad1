-- Every river's whole chain of parents is listed; it ends when a river would come again.
-- uses: finite_sections
WITH RECURSIVE placed AS (
    SELECT s.* FROM finite_sections AS s JOIN crs_params USING (crs)
    WHERE projected AND river_name IS NOT NULL AND kp IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
), mouths AS (
    FROM placed QUALIFY row_number() OVER (PARTITION BY catalog_path, river_name ORDER BY kp, section_id) = 1
), parents AS (
    SELECT m.catalog_path, m.river_name,
           first(s.river_name ORDER BY sqrt((s.x - m.x) ^ 2 + (s.y - m.y) ^ 2), s.section_id) AS parent_river
    FROM mouths AS m LEFT JOIN placed AS s
        ON s.catalog_path = m.catalog_path AND s.crs = m.crs AND s.river_name != m.river_name
       AND sqrt((s.x - m.x) ^ 2 + (s.y - m.y) ^ 2) <= 200
    GROUP BY m.catalog_path, m.river_name
), chains AS (
    SELECT catalog_path, river_name, river_name AS passed, parent_river AS onward FROM parents
    UNION
    SELECT c.catalog_path, c.river_name, p.river_name, p.parent_river
    FROM chains AS c JOIN parents AS p ON p.catalog_path = c.catalog_path AND p.river_name = c.onward
), downstream AS (
    SELECT catalog_path, river_name, max(passed) FILTER (onward IS NULL) AS outlet_river, count(*) - 1 AS steps
    FROM chains GROUP BY ALL
), upstream AS (
    SELECT catalog_path, passed AS river_name, count(*) - 1 AS upstream_rivers FROM chains GROUP BY catalog_path, passed
)
SELECT catalog_path, river_name, parent_river, outlet_river,
       CAST(if(outlet_river IS NULL, NULL, steps) AS INT) AS depth, upstream_rivers
FROM parents JOIN downstream USING (catalog_path, river_name) JOIN upstream USING (catalog_path, river_name)
