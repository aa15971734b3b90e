-- uses: published_summaries, panel_values
WITH candidates AS (
    SELECT report_id, variable, sum(value) AS total, avg(value) AS plain_mean,
           sum(value * adm) FILTER (adm > 0) / sum(adm) FILTER (adm > 0) AS pupil_mean,
           sum(value * adm / adm_pop_ratio_pct) FILTER (adm > 0 AND adm_pop_ratio_pct > 0)
               / sum(adm / adm_pop_ratio_pct) FILTER (adm > 0 AND adm_pop_ratio_pct > 0) AS population_mean
    FROM panel_values WHERE value IS NOT NULL GROUP BY ALL
)
SELECT report_id, page, row_no, variable, value AS published, total, plain_mean, pupil_mean, population_mean,
       CASE WHEN abs(total - value) <= allowed THEN 'total'
            WHEN abs(pupil_mean - value) <= allowed THEN 'pupil_mean'
            WHEN abs(population_mean - value) <= allowed THEN 'population_mean'
            WHEN abs(plain_mean - value) <= allowed THEN 'plain_mean' ELSE 'none' END AS formula
FROM (SELECT *, 0.0005 * abs(value) + 1e-9 AS allowed FROM published_summaries)
LEFT JOIN candidates USING (report_id, variable)
WHERE label = 'Statewide' AND value IS NOT NULL
