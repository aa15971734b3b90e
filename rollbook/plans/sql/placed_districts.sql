-- Backfilled district rows with the county in which they count.
-- uses: backfill_district_ids, winning_rules
SELECT b.* REPLACE (coalesce(r.target, b.county_id) AS county_id), b.county_id AS own_county_id
FROM backfill_district_ids b
LEFT JOIN winning_rules r ON r.kind = 'county_id' AND r.state_id = b.state_id AND r.lookup = b.district_id
