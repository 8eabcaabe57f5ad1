-- The transitive closure of haversine links.
-- uses: ingest_stations
WITH RECURSIVE placed AS (
    SELECT station_id, radians(lat) AS phi, radians(lon) AS lam
    FROM ingest_stations WHERE abs(lat) < 90 AND abs(lon) <= 180
), links AS (
    SELECT a.station_id, b.station_id AS other
    FROM placed AS a JOIN placed AS b ON b.phi BETWEEN a.phi - 2e-5 AND a.phi + 2e-5
    WHERE 2 * 6371008.8 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2))) <= 100
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.station_id, links.other FROM reached JOIN links ON links.station_id = reached.other
)
SELECT reached.station_id, min(other) AS group_id, count(*) AS group_size,
       count(*) FILTER (is_active) AS active_stations
FROM reached JOIN ingest_stations AS s ON s.station_id = other
GROUP BY reached.station_id HAVING group_size > 1
