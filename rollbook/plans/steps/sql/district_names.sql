-- uses: clean_enrollment
SELECT office_id, school_year, row_no, name FROM clean_enrollment
