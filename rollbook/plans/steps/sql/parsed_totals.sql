-- uses: sheet_cells
SELECT office_id, school_year, row_no, raw[15] AS printed, figures[15] AS adm_tot FROM sheet_cells
