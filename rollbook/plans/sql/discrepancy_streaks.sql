-- uses: first_gaps
WITH marked AS (
    SELECT *, NOT coalesce(lag(fy) OVER county = fy - 1 AND sign(lag(diff) OVER county) = sign(diff), false) AS starts
    FROM first_gaps WHERE diff <> 0
    WINDOW county AS (PARTITION BY state_id, county_id ORDER BY fy)
)
SELECT state_id, county_id, min(fy) AS first_fy, max(fy) AS last_fy, count(*)::INT AS n_years,
       CASE WHEN min(diff) > 0 THEN 'over' ELSE 'under' END AS direction, sum(diff) AS total_diff
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY state_id, county_id ORDER BY fy) AS streak FROM marked)
GROUP BY state_id, county_id, streak
HAVING count(*) >= 2
