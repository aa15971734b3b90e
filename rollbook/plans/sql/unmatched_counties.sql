-- uses: clean_published_panel, build_crosswalk, county_rolling_adm, reconcile_adm
SELECT state_id, fy,
       CASE WHEN EXISTS (FROM build_crosswalk c WHERE c.state_id = p.state_id AND c.county = p.county)
            THEN 'no_enrollment' ELSE 'unknown_name' END AS reason,
       county AS label
FROM (SELECT DISTINCT state_id, fy, lower(county) AS county FROM clean_published_panel) p
ANTI JOIN reconcile_adm USING (state_id, fy, county)
UNION ALL
SELECT state_id, fy, 'not_published', county_id
FROM county_rolling_adm
ANTI JOIN reconcile_adm USING (state_id, county_id, fy)
SEMI JOIN clean_published_panel USING (state_id, fy)
