-- uses: all_county_systems
SELECT *, regexp_replace(name, ' county', '') AS county FROM all_county_systems
