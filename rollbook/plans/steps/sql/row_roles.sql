-- uses: sheet_cells, clean_enrollment
SELECT office_id, school_year, row_no,
       CASE WHEN row_no < 5 THEN 'title' WHEN row_no = 5 THEN 'header' WHEN c.raw IS NULL THEN 'unknown_width'
            WHEN c.name IS NULL THEN 'unnamed' WHEN e.name IS NULL THEN 'noise' ELSE 'district' END AS role
FROM sheet_rows
LEFT JOIN sheet_cells c USING (office_id, school_year, row_no)
LEFT JOIN clean_enrollment e USING (office_id, school_year, row_no)
