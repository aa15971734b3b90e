-- uses: clean_published_panel
SELECT report_id, page, row_no,
       coalesce(regexp_replace(
           COLUMNS(* EXCLUDE (report_id, page, row_no, state_id, fy, county))::DECIMAL(38, 4)::VARCHAR, '\.?0*$', ''
       ), 'NA')
FROM clean_published_panel
