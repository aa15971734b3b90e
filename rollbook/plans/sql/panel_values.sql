-- The panel with one row per county row and variable.
-- uses: clean_published_panel, report_cells, report_variables
SELECT p.*, variable, figures[place] AS value, raw[place] AS text
FROM clean_published_panel p
JOIN report_cells USING (report_id, page, row_no)
JOIN report_variables ON place <= len(figures)
