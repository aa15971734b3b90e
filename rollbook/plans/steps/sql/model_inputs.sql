-- uses: clean_published_panel
SELECT state_id, fy, county, prop_pp, sales_pp, pci, res_farm_assess_ratio_pct, adm_pop_ratio_pct, rev_pp
FROM clean_published_panel
