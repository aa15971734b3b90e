-- uses: adjust_enrollment
WITH sides AS (
    SELECT 'transfer_in' AS kind, transfer_id AS entry_id, state_id, to_id AS district_id, school_year, amount AS delta
    FROM pupil_transfers
    UNION ALL
    SELECT 'transfer_out', transfer_id, state_id, from_id, school_year, -amount FROM pupil_transfers
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY state_id, district_id, school_year
                                 ORDER BY entry_id, kind = 'transfer_out') AS turn
    FROM sides
    UNION ALL
    SELECT 'adjustment', adjustment_id, state_id, district_id, school_year, delta,
           row_number() OVER (PARTITION BY state_id, district_id, school_year, stage ORDER BY priority, adjustment_id)
    FROM pupil_adjustments
), targets AS (
    SELECT state_id, district_id, school_year, count(*) AS found, count(adm_tot) AS valued
    FROM adjust_enrollment GROUP BY ALL
)
SELECT kind, entry_id, state_id, district_id, school_year, delta, coalesce(found, 0) AS n_rows,
       CASE WHEN turn > 1 THEN 'shadowed' WHEN found IS NULL THEN 'no_row'
            WHEN valued = 0 THEN 'no_value' ELSE 'applied' END AS status,
       CASE WHEN status = 'applied' THEN delta * valued ELSE 0 END AS effect
FROM entries
LEFT JOIN targets USING (state_id, district_id, school_year)
