-- Published membership with every county id of its lower-cased name.
-- uses: clean_published_panel, build_crosswalk
SELECT report_id, page, row_no, p.state_id, c.county, adm, fy, county_id
FROM clean_published_panel p
JOIN build_crosswalk c ON c.state_id = p.state_id AND c.county = lower(p.county)
