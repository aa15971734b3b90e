-- uses: placed_districts
SELECT state_id, county_id, school_year, coalesce(sum(adm_tot), 0) AS adm
FROM placed_districts
WHERE district_id IS NOT NULL
GROUP BY ALL
