-- uses: placed_districts, build_crosswalk
SELECT office_id, school_year, row_no, district_id, state_id, name, county_id, adm_tot,
       CASE WHEN district_id IS NULL THEN 'no_id' ELSE 'unknown_county' END AS reason
FROM placed_districts
ANTI JOIN build_crosswalk USING (state_id, county_id)
