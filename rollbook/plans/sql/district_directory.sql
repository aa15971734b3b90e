-- uses: clean_enrollment
SELECT state_id, name, district_id, min(school_year) AS first_year, max(school_year) AS last_year,
       count(DISTINCT school_year) AS n_years
FROM clean_enrollment
WHERE district_id IS NOT NULL
GROUP BY ALL
