-- uses: report_cells
SELECT report_id, page, row_no, state_id, fy, county,
       figures[1] AS rev_pp, figures[2] AS prop_pp, figures[3] AS sales_pp, figures[4] AS pci,
       figures[5] AS res_farm_assess_ratio_pct, figures[6] AS adm_pop_ratio_pct, figures[7] AS fc_pp,
       figures[8] AS adm, figures[9] AS tot_fc, figures[10] AS fc_index, figures[11] AS prior_fy_fc_index_pct
FROM report_cells
WHERE county NOT IN ('', 'County Area', 'Statewide', 'Min', 'Max')
