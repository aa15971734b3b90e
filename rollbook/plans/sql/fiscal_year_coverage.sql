-- uses: clean_published_panel
WITH calendar AS (
    SELECT state_id, unnest((SELECT generate_series(min(fy), max(fy)) FROM clean_published_panel))::INT AS fy
    FROM (SELECT DISTINCT state_id FROM clean_published_panel)
)
SELECT state_id, fy, count(county) AS n_rows, count(DISTINCT lower(county)) AS n_counties,
       count(rev_pp + prop_pp + sales_pp + pci + res_farm_assess_ratio_pct + adm_pop_ratio_pct) AS n_complete,
       n_complete >= 7 AS enough_rows
FROM calendar
LEFT JOIN clean_published_panel USING (state_id, fy)
GROUP BY state_id, fy
