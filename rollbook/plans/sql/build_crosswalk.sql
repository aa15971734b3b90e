-- uses: clean_enrollment
SELECT DISTINCT state_id, regexp_replace(name, ' county', '') AS county, left(district_id, -1) AS county_id
FROM (SELECT state_id, name, district_id FROM clean_enrollment WHERE district_id LIKE '%0'
      UNION ALL
      SELECT state_id, lookup, target FROM key_rules WHERE kind = 'crosswalk')
