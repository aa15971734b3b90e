-- uses: clean_enrollment, winning_rules
SELECT office_id, school_year, row_no, e.state_id, name, district_id,
       coalesce(target, left(district_id, -1)) AS county_id, county_id <> left(district_id, -1) AS moved
FROM clean_enrollment e
LEFT JOIN winning_rules r ON r.kind = 'county_id' AND r.state_id = e.state_id AND r.lookup = e.district_id
