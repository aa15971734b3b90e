-- The measures of a report by position.
SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS place
FROM (SELECT ['rev_pp', 'prop_pp', 'sales_pp', 'pci', 'res_farm_assess_ratio_pct', 'adm_pop_ratio_pct', 'fc_pp',
              'adm', 'tot_fc', 'fc_index', 'prior_fy_fc_index_pct'] AS names)
