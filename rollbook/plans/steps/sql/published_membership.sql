-- uses: clean_published_panel
SELECT report_id, page, row_no, state_id, fy AS fiscal_year, county, adm AS adm_published FROM clean_published_panel
