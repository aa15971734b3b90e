-- uses: assemble_page_tables
SELECT report_id, page, row_no, cells FROM report_rows UNION ALL SELECT * FROM assemble_page_tables
