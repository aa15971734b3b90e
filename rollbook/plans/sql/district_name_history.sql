-- uses: clean_enrollment
WITH yearly AS (
    SELECT state_id, district_id, school_year, name FROM clean_enrollment
    WHERE district_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_id, district_id, school_year ORDER BY office_id, row_no) = 1
), marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY state_id, district_id ORDER BY school_year) AS renamed
    FROM yearly
), numbered AS (
    SELECT *, sum(renamed::INT) OVER (PARTITION BY state_id, district_id ORDER BY school_year)::INT AS version
    FROM marked
)
SELECT state_id, district_id, version, name, min(school_year) AS valid_from,
       lead(min(school_year)) OVER (PARTITION BY state_id, district_id ORDER BY version) - 1 AS valid_to,
       max(school_year) AS last_seen, valid_to IS NULL AS is_current
FROM numbered
GROUP BY state_id, district_id, version, name
