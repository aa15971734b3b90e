-- uses: county_rolling_adm
SELECT state_id, county_id, school_year, adm_calculated, round_even(round(adm_calculated, 6), 0) AS whole
FROM county_rolling_adm
