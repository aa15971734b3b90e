-- The gap of the first printed row of each county and fiscal year.
-- uses: reconcile_adm
SELECT state_id, county_id, fy, diff
FROM reconcile_adm
QUALIFY row_number() OVER (PARTITION BY state_id, county_id, fy ORDER BY report_id, page, row_no) = 1
