-- uses: adjust_enrollment, placed_districts
SELECT a.state_id, county_id, school_year,
       coalesce(sum(a.adm_tot) FILTER (county_id = own_county_id AND NOT p.backfilled), 0) AS reported,
       coalesce(sum(a.adm_tot) FILTER (county_id = own_county_id AND p.backfilled), 0) AS backfilled,
       coalesce(sum(a.adm_tot) FILTER (county_id <> own_county_id), 0) AS reassigned,
       coalesce(sum(transfer_delta) FILTER (a.adm_tot IS NOT NULL), 0) AS transferred,
       coalesce(sum(adjustment_delta) FILTER (a.adm_tot IS NOT NULL), 0) AS added,
       coalesce(sum(adm_adjusted), 0) AS adm
FROM adjust_enrollment a
JOIN placed_districts p USING (office_id, school_year, row_no, district_id)
GROUP BY a.state_id, county_id, school_year
