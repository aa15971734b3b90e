-- uses: clean_enrollment
SELECT row_number() OVER (ORDER BY state_id, district_id NULLS LAST, school_year, office_id, row_no) AS position,
       state_id, district_id, school_year, office_id, row_no
FROM clean_enrollment
