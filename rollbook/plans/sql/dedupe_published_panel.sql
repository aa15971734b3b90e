-- uses: clean_published_panel
SELECT state_id, county, fy, report_id, * EXCLUDE (state_id, county, fy, report_id, page, row_no),
       count(*) OVER printings AS n_printed,
       count(DISTINCT [rev_pp, prop_pp, sales_pp, pci, res_farm_assess_ratio_pct, adm_pop_ratio_pct, fc_pp, adm,
                       tot_fc, fc_index, prior_fy_fc_index_pct]) OVER printings > 1 AS conflicting
FROM (SELECT * REPLACE (lower(county) AS county) FROM clean_published_panel)
WINDOW printings AS (PARTITION BY state_id, county, fy)
QUALIFY row_number() OVER (printings ORDER BY report_id, page, row_no) = 1
