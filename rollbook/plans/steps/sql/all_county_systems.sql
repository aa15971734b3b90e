-- uses: printed_county_systems
SELECT * FROM printed_county_systems
UNION ALL
SELECT state_id, lookup, target FROM key_rules WHERE kind = 'crosswalk'
