-- uses: published_summaries, panel_values
WITH statistics AS (
    SELECT report_id, variable, min(value) AS lowest, max(value) AS highest, avg(value) AS mean
    FROM panel_values GROUP BY ALL
)
SELECT report_id, page, row_no, variable, state_id, fy, label, value AS published,
       CASE label WHEN 'Min' THEN lowest WHEN 'Max' THEN highest WHEN 'Statewide' THEN mean END AS computed,
       CASE WHEN abs(published - computed) <= 1e-9 * abs(published) THEN 0 ELSE published - computed END AS gap,
       gap = 0 AS agrees
FROM published_summaries
LEFT JOIN statistics USING (report_id, variable)
