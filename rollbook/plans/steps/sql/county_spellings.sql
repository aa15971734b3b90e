-- uses: clean_published_panel
SELECT DISTINCT state_id, lower(p.county) AS county, p.county AS printed FROM clean_published_panel p
