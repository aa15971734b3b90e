-- uses: district_directory
SELECT DISTINCT state_id, district_id, left(district_id, -1) AS county_id FROM district_directory
