-- uses: district_directory
SELECT state_id, name, district_id FROM district_directory
