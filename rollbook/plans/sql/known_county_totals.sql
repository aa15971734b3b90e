-- uses: county_year_totals, build_crosswalk
SELECT * FROM county_year_totals SEMI JOIN build_crosswalk USING (state_id, county_id)
