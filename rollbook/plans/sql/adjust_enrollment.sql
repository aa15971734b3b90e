-- uses: backfill_district_ids
WITH first_transfers AS (
    SELECT state_id, school_year, district_id, CASE WHEN to_id = district_id THEN amount ELSE -amount END AS delta
    FROM (SELECT *, unnest([from_id, to_id]) AS district_id FROM pupil_transfers)
    QUALIFY row_number() OVER (PARTITION BY state_id, school_year, district_id ORDER BY transfer_id) = 1
), first_adjustments AS (
    SELECT * FROM pupil_adjustments
    QUALIFY row_number() OVER (PARTITION BY state_id, school_year, district_id, stage
                               ORDER BY priority, adjustment_id) = 1
), additions AS (
    SELECT state_id, school_year, district_id, sum(delta) AS delta FROM first_adjustments GROUP BY ALL
)
SELECT office_id, school_year, row_no, district_id, state_id, adm_tot,
       coalesce(t.delta, 0) AS transfer_delta, coalesce(a.delta, 0) AS adjustment_delta,
       adm_tot + transfer_delta + adjustment_delta AS adm_adjusted
FROM backfill_district_ids
LEFT JOIN first_transfers t USING (state_id, school_year, district_id)
LEFT JOIN additions a USING (state_id, school_year, district_id)
WHERE district_id IS NOT NULL
