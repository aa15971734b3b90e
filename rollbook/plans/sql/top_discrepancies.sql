-- uses: reconcile_adm
SELECT state_id,
       row_number() OVER (PARTITION BY state_id
                          ORDER BY abs(diff) DESC, fy, report_id, page, row_no, county_id)::INT AS rank,
       county, county_id, fy, adm, adm_calculated, diff, pct_diff
FROM reconcile_adm
WHERE pct_diff <> 0
QUALIFY rank <= 10
