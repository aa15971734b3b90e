-- uses: clean_enrollment, sheet_cells
WITH summed AS (
    SELECT office_id, school_year, count(*) AS n, sum(adm_tot) AS pupils FROM clean_enrollment GROUP BY ALL
), printed AS (
    SELECT office_id, school_year, figures[15] AS printed_total FROM sheet_cells
    WHERE contains(name, 'grand total')
    QUALIFY row_number() OVER (PARTITION BY office_id, school_year ORDER BY row_no DESC) = 1
)
SELECT office_id, school_year, coalesce(n, 0) AS n_districts, coalesce(pupils, 0) AS district_sum, printed_total,
       round(printed_total - district_sum, 6) AS gap,
       CASE WHEN gap IS NULL THEN 'no_total' WHEN abs(gap) <= 0.5 THEN 'ok' ELSE 'mismatch' END AS status
FROM (SELECT DISTINCT office_id, school_year FROM sheet_rows)
LEFT JOIN summed USING (office_id, school_year)
LEFT JOIN printed USING (office_id, school_year)
