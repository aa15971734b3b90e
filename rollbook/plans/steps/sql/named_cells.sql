SELECT report_id, page, row_no, cells[1] AS county, cells[2] AS rev_pp, cells[3] AS prop_pp, cells[4] AS sales_pp,
       cells[5] AS pci, cells[6] AS res_farm_assess_ratio_pct, cells[7] AS adm_pop_ratio_pct, cells[8] AS fc_pp,
       cells[9] AS adm, cells[10] AS tot_fc, cells[11] AS fc_index, cells[12] AS prior_fy_fc_index_pct
FROM report_rows
WHERE len(cells) = 12
