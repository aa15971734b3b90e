-- uses: clean_published_panel
SELECT report_id, page, row_no, county, fc_pp * adm AS tot_fc_calculated,
       abs(tot_fc_calculated - tot_fc) <= (abs(fc_pp) + abs(adm)) / 2 + 1 AS total_ok,
       100 * tot_fc / nullif(sum(tot_fc) OVER (PARTITION BY report_id), 0) AS index_calculated,
       abs(index_calculated - fc_index) < 0.00015 AS index_ok
FROM clean_published_panel
