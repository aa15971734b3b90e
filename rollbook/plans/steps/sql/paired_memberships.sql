-- uses: reconcile_adm
SELECT report_id, page, row_no, state_id, county_id, fy, adm, adm_calculated FROM reconcile_adm
