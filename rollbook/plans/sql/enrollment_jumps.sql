-- uses: county_year_totals
WITH growths AS (
    SELECT a.state_id, a.county_id, a.school_year, a.adm, b.adm AS previous_adm, a.adm / b.adm - 1 AS growth
    FROM county_year_totals a
    JOIN county_year_totals b
        ON b.state_id = a.state_id AND b.county_id = a.county_id AND b.school_year = a.school_year - 1
    WHERE b.adm > 0.5
), centred AS (
    SELECT *, growth - median(growth) OVER (PARTITION BY state_id, school_year) AS excess FROM growths
), scaled AS (
    SELECT *, median(abs(excess)) OVER peers AS spread, count(*) OVER peers AS n
    FROM centred WINDOW peers AS (PARTITION BY state_id, school_year)
)
SELECT state_id, county_id, school_year, adm, previous_adm, excess / (1.4826 * spread) AS score
FROM scaled
WHERE n >= 5 AND spread >= 1e-6 AND abs(score) > 3.5
