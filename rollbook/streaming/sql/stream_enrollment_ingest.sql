-- uses: clean_enrollment
SELECT e.*, landed_at
FROM clean_enrollment e
JOIN sheet_rows USING (office_id, school_year, row_no)
