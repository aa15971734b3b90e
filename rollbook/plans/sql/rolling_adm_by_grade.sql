-- uses: placed_districts, sheet_cells, sheet_variables, build_crosswalk
WITH sums AS (
    SELECT p.state_id, county_id, school_year, variable, coalesce(sum(figures[place]), 0) AS adm
    FROM placed_districts p
    JOIN sheet_cells USING (office_id, school_year, row_no)
    JOIN sheet_variables ON place <= len(figures)
    GROUP BY ALL
)
SELECT state_id, county_id, school_year, variable, adm,
       (adm + lag(adm) OVER series + lag(adm, 2) OVER series) / 3 AS adm_calculated, school_year + 2 AS fy
FROM sums
SEMI JOIN build_crosswalk USING (state_id, county_id)
WINDOW series AS (PARTITION BY state_id, county_id, variable ORDER BY school_year)
