-- uses: cells_without_headers
SELECT report_id, page, row_no, county,
       regexp_replace(COLUMNS(* EXCLUDE (report_id, page, row_no, county)), '[,$% \t\n\v\f\r]', '', 'g')
FROM cells_without_headers
