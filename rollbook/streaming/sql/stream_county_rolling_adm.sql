-- uses: county_rolling_adm, county_year_totals
SELECT state_id, county_id, school_year, adm, adm_calculated, fy
FROM county_rolling_adm
JOIN county_year_totals USING (state_id, county_id, school_year)
