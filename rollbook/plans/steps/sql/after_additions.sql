-- uses: adjust_enrollment
SELECT office_id, school_year, row_no, district_id, adm_tot, adjustment_delta,
       adm_tot + adjustment_delta AS adm_adjusted
FROM adjust_enrollment
