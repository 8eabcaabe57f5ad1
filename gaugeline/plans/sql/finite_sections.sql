-- The cross-sections with NaN and infinities as null.
SELECT * REPLACE (if(isfinite(kp), kp, NULL) AS kp, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y)
FROM cross_sections
