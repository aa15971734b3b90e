-- uses: county_year_totals
SELECT state_id, county_id, school_year, adm,
       (adm + lag(adm) OVER county + lag(adm, 2) OVER county) / 3 AS adm_calculated
FROM county_year_totals
WINDOW county AS (PARTITION BY state_id, county_id ORDER BY school_year)
