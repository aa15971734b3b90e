-- uses: clean_published_panel
SELECT row_number() OVER (ORDER BY fy, report_id, page, row_no) AS position, fy, report_id, page, row_no, county
FROM clean_published_panel
