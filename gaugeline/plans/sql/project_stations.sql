-- Station positions by Krueger's series, here to fifth order and in its atanh form.
-- uses: ingest_stations, resolve_run_sources
WITH wanted AS (
    SELECT DISTINCT water_system, crs
    FROM model_runs JOIN resolve_run_sources USING (run_id)
    JOIN (SELECT DISTINCT catalog_path, crs FROM cross_sections) USING (catalog_path)
), terms AS (
    SELECT *, 1 / inverse_flattening AS f, f / (2 - f) AS n, sqrt(f * (2 - f)) AS e,
           k0 * semi_major_m / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS scale,
           [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 - 127 * n ^ 5 / 288,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 + 281 * n ^ 5 / 630,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 + 15061 * n ^ 5 / 26880,
            49561 * n ^ 4 / 161280 - 179 * n ^ 5 / 168,
            34729 * n ^ 5 / 80640] AS a,
           sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS tau,
           atan(sinh(atanh(sin(radians(lat0))) - e * atanh(e * sin(radians(lat0))))) AS xi0,
           atan2(tau, cos(radians(lon - lon0))) AS xi,
           atanh(sin(radians(lon - lon0)) / sqrt(1 + tau ^ 2)) AS eta
    FROM ingest_stations JOIN wanted USING (water_system) JOIN crs_params USING (crs)
    WHERE abs(lat) < 90 AND abs(lon) <= 180
)
SELECT station_id, crs,
       if(projected, false_easting_m + scale * (eta + list_sum(list_transform(
           a, lambda c, j: c * cos(2 * j * xi) * sinh(2 * j * eta)))), lon) AS x,
       if(projected, false_northing_m + scale * (xi - xi0 + list_sum(list_transform(
           a, lambda c, j: c * (sin(2 * j * xi) * cosh(2 * j * eta) - sin(2 * j * xi0))))), lat) AS y
FROM terms
