-- uses: dedupe_published_panel
SELECT a.state_id, a.county, a.fy, a.prior_fy_fc_index_pct, b.fc_index AS previous_index,
       round(a.prior_fy_fc_index_pct - b.fc_index, 6) AS gap,
       CASE WHEN b.fy IS NULL THEN 'no_previous_row' WHEN gap IS NULL THEN 'missing_value'
            WHEN gap = 0 THEN 'same' ELSE 'restated' END AS status
FROM dedupe_published_panel a
LEFT JOIN dedupe_published_panel b ON b.state_id = a.state_id AND b.county = a.county AND b.fy = a.fy - 1
