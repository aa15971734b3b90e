-- uses: cells_without_headers
SELECT report_id, page, row_no, county, county IN ('Statewide', 'Min', 'Max') AS is_summary FROM cells_without_headers
