-- uses: sheet_cells
SELECT office_id, school_year, row_no, printed_id, name,
       CASE len(cells) WHEN 17 THEN 'with_id' WHEN 16 THEN 'without_id' ELSE 'unknown' END AS layout
FROM sheet_rows
LEFT JOIN sheet_cells USING (office_id, school_year, row_no)
WHERE row_no > 5
