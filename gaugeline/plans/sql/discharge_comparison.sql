-- uses: graded_stations
SELECT * EXCLUDE (variable, index_score, index_color) FROM graded_stations WHERE variable = 'discharge'
