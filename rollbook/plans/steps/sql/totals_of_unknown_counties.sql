-- uses: county_year_totals, build_crosswalk
SELECT state_id, county_id, school_year, adm
FROM county_year_totals
ANTI JOIN build_crosswalk USING (state_id, county_id)
