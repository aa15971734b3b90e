-- uses: assemble_page_tables
SELECT t.* FROM assemble_page_tables t JOIN report_plan p USING (report_id)
WHERE t.page BETWEEN p.first_page AND p.last_page
