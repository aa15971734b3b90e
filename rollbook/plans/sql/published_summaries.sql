-- uses: report_cells, report_variables
SELECT report_id, page, row_no, variable, state_id, fy, county AS label, figures[place] AS value
FROM report_cells
JOIN report_variables ON place <= len(figures)
WHERE county IN ('Statewide', 'Min', 'Max')
