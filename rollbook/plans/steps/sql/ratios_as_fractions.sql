-- uses: clean_published_panel
SELECT report_id, page, row_no, res_farm_assess_ratio_pct, adm_pop_ratio_pct, fc_index FROM clean_published_panel
