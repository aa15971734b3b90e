-- uses: reconcile_adm
SELECT report_id, state_id, fy, count(*) AS n_matched, count(*) FILTER (pct_diff <> 0) AS n_alerts,
       coalesce(sum(diff) FILTER (pct_diff <> 0), 0) AS net_diff,
       min(landed_at) FILTER (pct_diff <> 0) AS first_alert_at
FROM reconcile_adm
JOIN report_rows USING (report_id, page, row_no)
GROUP BY ALL
