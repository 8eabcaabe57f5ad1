-- uses: printed_scores
SELECT run_id, station_id, variable,
       regexp_replace(station_id || '_' || station_name || '.png', '[\\/:*?"<>|]', '_', 'g') AS file_name,
       station_name || ' (' || station_id || ') — ' || river_name
           || ' KP=' || coalesce(ltrim(shown['kp'], '+'), '?') AS title,
       if(variable = 'waterlevel', 'Water level [m, T.P.]', 'Discharge [m3/s]') AS y_label,
       CASE WHEN n_points = 0 THEN NULL
            WHEN variable = 'waterlevel' THEN concat_ws(
                chr(10), 'RMSE=' || ltrim(shown['rmse'], '+') || ' m', 'Bias=' || shown['bias'] || ' m',
                'NSE=' || ltrim(shown['nse'], '+'), 'Peak diff=' || shown['peak'] || ' m',
                'Peak time diff=' || shown['delay'] || ' h', 'Match dist=' || ltrim(shown['distance'], '+') || ' m')
            ELSE concat_ws(
                chr(10), 'NSE=' || ltrim(shown['nse'], '+'), 'KGE=' || ltrim(shown['kge'], '+'),
                'PBIAS=' || shown['pbias'] || '%', 'Peak diff=' || shown['peak'] || ' m3/s',
                'Peak time diff=' || shown['delay'] || ' h', 'Volume diff=' || shown['volume'] || '%',
                'Match dist=' || ltrim(shown['distance'], '+') || ' m') END AS annotation
FROM printed_scores WHERE station_id IS NOT NULL
