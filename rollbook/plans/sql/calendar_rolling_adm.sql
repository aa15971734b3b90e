-- uses: known_county_totals
WITH calendar AS (
    SELECT state_id, county_id, unnest(generate_series(min(school_year), max(school_year)))::INT AS school_year
    FROM known_county_totals GROUP BY state_id, county_id
), filled AS (
    SELECT c.*, a.school_year = b.school_year AS observed,
           CASE WHEN observed THEN a.adm
                ELSE a.adm + (b.adm - a.adm) * (c.school_year - a.school_year) / (b.school_year - a.school_year)
           END AS adm
    FROM calendar c
    ASOF JOIN known_county_totals a
        ON a.state_id = c.state_id AND a.county_id = c.county_id AND a.school_year <= c.school_year
    ASOF JOIN known_county_totals b
        ON b.state_id = c.state_id AND b.county_id = c.county_id AND b.school_year >= c.school_year
)
SELECT state_id, county_id, school_year, school_year + 2 AS fy, observed, adm,
       (observed::INT + lag(observed::INT, 1, 0) OVER county + lag(observed::INT, 2, 0) OVER county) AS n_observed,
       (adm + lag(adm) OVER county + lag(adm, 2) OVER county) / 3 AS adm_calendar
FROM filled
WINDOW county AS (PARTITION BY state_id, county_id ORDER BY school_year)
