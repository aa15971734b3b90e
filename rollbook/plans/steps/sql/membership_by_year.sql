-- uses: dedupe_published_panel
SELECT state_id, county, max(adm) FILTER (fy = 2017) AS FY2017, max(adm) FILTER (fy = 2022) AS FY2022,
       max(adm) FILTER (fy = 2026) AS FY2026
FROM dedupe_published_panel
WHERE fy IN (2017, 2022, 2026)
GROUP BY ALL
