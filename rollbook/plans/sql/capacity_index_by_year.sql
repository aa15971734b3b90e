-- uses: dedupe_published_panel
WITH wide AS (
    SELECT state_id, county, max(fc_index) FILTER (fy = 2017) AS FY2017, max(fc_index) FILTER (fy = 2022) AS FY2022,
           max(fc_index) FILTER (fy = 2026) AS FY2026
    FROM dedupe_published_panel WHERE fy IN (2017, 2022, 2026) GROUP BY ALL
)
SELECT *,
       CASE WHEN FY2017 IS NOT NULL THEN rank() OVER (PARTITION BY state_id ORDER BY FY2017 DESC) END AS first_rank,
       CASE WHEN FY2026 IS NOT NULL THEN rank() OVER (PARTITION BY state_id ORDER BY FY2026 DESC) END AS last_rank,
       first_rank - last_rank AS places_gained
FROM wide
