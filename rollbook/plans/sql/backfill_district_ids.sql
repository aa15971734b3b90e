-- uses: clean_enrollment, district_directory
SELECT office_id, school_year, row_no, district_id, state_id, name, left(district_id, -1) AS county_id,
       false AS backfilled, adm_tot
FROM clean_enrollment
WHERE district_id IS NOT NULL
UNION ALL
SELECT office_id, school_year, row_no, d.district_id, state_id, name, left(d.district_id, -1),
       d.district_id IS NOT NULL, adm_tot
FROM clean_enrollment e
LEFT JOIN district_directory d USING (state_id, name)
WHERE e.district_id IS NULL
