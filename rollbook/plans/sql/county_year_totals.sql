-- uses: adjust_enrollment, placed_districts
SELECT a.state_id, county_id, school_year, coalesce(sum(adm_adjusted), 0) AS adm, count(*) AS n_rows,
       count(*) - count(adm_adjusted) AS n_missing
FROM adjust_enrollment a
JOIN placed_districts USING (office_id, school_year, row_no, district_id)
GROUP BY ALL
