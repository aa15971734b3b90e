-- uses: clean_published_panel
SELECT row_number() OVER (ORDER BY fy, report_id, page, row_no) AS position,
       * EXCLUDE (report_id, page, row_no, fy), fy
FROM clean_published_panel
