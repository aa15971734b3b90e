-- uses: clean_enrollment
SELECT office_id, school_year, row_no, state_id, name, adm_tot FROM clean_enrollment WHERE district_id IS NULL
