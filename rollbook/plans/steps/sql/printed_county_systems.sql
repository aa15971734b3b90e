-- uses: name_id_pairings
SELECT * FROM name_id_pairings WHERE district_id LIKE '%0'
