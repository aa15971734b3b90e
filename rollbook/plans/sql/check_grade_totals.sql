-- uses: clean_enrollment, sheet_cells
SELECT office_id, school_year, row_no, e.state_id, district_id, e.name, adm_tot,
       list_sum(figures[1:14]) AS grade_sum, (14 - list_count(figures[1:14]))::INT AS n_missing,
       round(adm_tot - grade_sum, 6) AS gap,
       CASE WHEN adm_tot IS NULL THEN 'no_total' WHEN gap > 0 AND n_missing > 0 THEN 'hidden_grades'
            ELSE 'mismatch' END AS problem
FROM clean_enrollment e
JOIN sheet_cells USING (office_id, school_year, row_no)
WHERE n_missing < 14 AND (adm_tot IS NULL OR abs(gap) > 0.5)
