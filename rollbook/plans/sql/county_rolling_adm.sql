-- uses: known_county_totals
SELECT state_id, county_id, school_year,
       (adm + lag(adm) OVER county + lag(adm, 2) OVER county) / 3 AS adm_calculated, school_year + 2 AS fy
FROM known_county_totals
WINDOW county AS (PARTITION BY state_id, county_id ORDER BY school_year)
