-- uses: panel_values
SELECT report_id, page, row_no, variable, value FROM panel_values
