-- Station positions on the Tokyo datum, by Vermeille's closed form and Krueger's series to fifth order.
-- uses: ingest_stations, project_stations
WITH moved AS (
    SELECT station_id, crs, x AS plain_x, y AS plain_y, lon, lat0, lon0, k0, false_easting_m, false_northing_m,
           (2 - 1 / 298.257223563::DOUBLE) / 298.257223563::DOUBLE AS wgs_e2,
           6378137 / sqrt(1 - wgs_e2 * sin(radians(lat)) ^ 2) AS normal,
           normal * cos(radians(lat)) * cos(radians(lon)) + 146.414 AS gx,
           normal * cos(radians(lat)) * sin(radians(lon)) - 507.337 AS gy,
           normal * (1 - wgs_e2) * sin(radians(lat)) - 680.507 AS gz
    FROM project_stations JOIN ingest_stations USING (station_id) JOIN crs_params USING (crs)
    WHERE projected
), on_bessel AS (
    SELECT *, 6377397.155::DOUBLE AS axis, 1 / 299.1528128::DOUBLE AS f, f * (2 - f) AS e2,
           (gx ^ 2 + gy ^ 2) / axis ^ 2 AS p, (1 - e2) * gz ^ 2 / axis ^ 2 AS q, (p + q - e2 ^ 2) / 6 AS r
    FROM moved
), cubic AS (
    SELECT *, e2 ^ 2 * p * q / (4 * r ^ 3) AS s, cbrt(1 + s + sqrt(s * (2 + s))) AS t, r * (1 + t + 1 / t) AS u
    FROM on_bessel
), quartic AS (
    SELECT *, sqrt(u ^ 2 + e2 ^ 2 * q) AS v, e2 * (u + v - q) / (2 * v) AS w, sqrt(u + v + w ^ 2) - w AS k FROM cubic
), shifted AS (
    SELECT *, degrees(atan2(gz, k * sqrt(gx ^ 2 + gy ^ 2) / (k + e2))) AS tokyo_lat,
           degrees(atan2(gy, gx)) AS tokyo_lon,
           f / (2 - f) AS n, sqrt(e2) AS e
    FROM quartic
), terms AS (
    SELECT *, if(abs(lon - lon0) <= 10, k0 * axis / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64), NULL) AS scale,
           [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 - 127 * n ^ 5 / 288,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 + 281 * n ^ 5 / 630,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 + 15061 * n ^ 5 / 26880,
            49561 * n ^ 4 / 161280 - 179 * n ^ 5 / 168,
            34729 * n ^ 5 / 80640] AS a,
           sinh(atanh(sin(radians(tokyo_lat))) - e * atanh(e * sin(radians(tokyo_lat)))) AS tau,
           atan(sinh(atanh(sin(radians(lat0))) - e * atanh(e * sin(radians(lat0))))) AS xi0,
           atan2(tau, cos(radians(tokyo_lon - lon0))) AS xi,
           atanh(sin(radians(tokyo_lon - lon0)) / sqrt(1 + tau ^ 2)) AS eta
    FROM shifted
), placed AS (
    SELECT *,
           false_easting_m + scale * (eta + list_sum(list_transform(
               a, lambda c, j: c * cos(2 * j * xi) * sinh(2 * j * eta)))) AS x,
           false_northing_m + scale * (xi - xi0 + list_sum(list_transform(
               a, lambda c, j: c * (sin(2 * j * xi) * cosh(2 * j * eta) - sin(2 * j * xi0))))) AS y
    FROM terms
)
SELECT station_id, crs, tokyo_lat, tokyo_lon, x, y, sqrt((x - plain_x) ^ 2 + (y - plain_y) ^ 2) AS shift_m FROM placed
