-- uses: reconcile_adm
SELECT report_id, page, row_no, county_id, diff, pct_diff FROM reconcile_adm
