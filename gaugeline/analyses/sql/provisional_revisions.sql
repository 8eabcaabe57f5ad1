-- uses: review_cases
SELECT station_id, variable, count(*) AS cases, count(*) FILTER (outcome = 'pending') AS pending,
       count(*) FILTER (outcome = 'withdrawn') AS withdrawn, count(*) FILTER (outcome = 'confirmed') AS confirmed,
       count(*) FILTER (outcome = 'changed') AS changed, avg(change) FILTER (outcome = 'changed') AS mean_change,
       max(abs(change)) FILTER (outcome = 'changed') AS max_abs_change
FROM review_cases GROUP BY station_id, variable
