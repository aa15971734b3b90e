-- uses: clean_enrollment
SELECT office_id, school_year, row_no, state_id, district_id, name, round_even(round(COLUMNS('^adm_'), 6), 0)
FROM clean_enrollment
