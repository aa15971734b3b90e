-- uses: reconcile_adm
SELECT ['state_year', 'state', 'year', 'all'][grouping(state_id, fy) + 1] AS level, state_id, fy,
       count(*) AS n_rows, count(DISTINCT (state_id, county_id)) AS n_counties, count(diff) AS n_compared,
       count(*) FILTER (diff = 0) AS n_equal, n_equal / nullif(n_compared, 0) AS share_equal,
       avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM reconcile_adm
GROUP BY CUBE (state_id, fy)
HAVING count(*) > 0
