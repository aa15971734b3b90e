-- uses: known_county_totals
SELECT state_id, county_id, school_year, adm FROM known_county_totals
