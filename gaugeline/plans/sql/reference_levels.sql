-- Alert levels above datum.
-- uses: alert_heights
SELECT station_id, level_no, ['水防団待機', '氾濫注意', '避難判断', '氾濫危険', '計画高水位'][level_no] AS label,
       gauge_zero_m + height_m AS level_m,
       printf('%s (%s%.2f m)', label, if(round(level_m * 1e9) < 0, '-', ''),
              round_even(abs(round(level_m * 1e9)) / 1e7, 0) / 100) AS legend
FROM alert_heights WHERE gauge_zero_m IS NOT NULL
