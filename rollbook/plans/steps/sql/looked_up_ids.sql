-- uses: backfill_district_ids
SELECT office_id, school_year, row_no, state_id, name, district_id
FROM backfill_district_ids
WHERE backfilled OR district_id IS NULL
