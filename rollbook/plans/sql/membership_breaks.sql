-- uses: county_year_totals, build_crosswalk
-- Every possible cut of every county is listed.
WITH RECURSIVE points AS (
    SELECT state_id, county_id, school_year, ln(adm) AS y, count(*) OVER county AS n,
           row_number() OVER (county ORDER BY school_year) AS place
    FROM county_year_totals SEMI JOIN build_crosswalk USING (state_id, county_id)
    WHERE adm > 0.501
    WINDOW county AS (PARTITION BY state_id, county_id)
), lines AS MATERIALIZED (
    SELECT state_id, county_id, a.n, a.place AS head, b.place AS tail, a.school_year AS first_year,
           b.school_year AS last_year, regr_slope(p.y, p.school_year) AS slope,
           regr_intercept(p.y, p.school_year - a.school_year) AS level,
           regr_syy(p.y, p.school_year) - slope * regr_sxy(p.y, p.school_year) + 0.02 AS cost
    FROM points a JOIN points b USING (state_id, county_id) JOIN points p USING (state_id, county_id)
    WHERE b.place >= a.place + 2 AND p.place BETWEEN a.place AND b.place
    GROUP BY state_id, county_id, a.n, a.place, b.place, a.school_year, b.school_year
), cuts AS (
    SELECT state_id, county_id, n, [0, tail] AS edges, cost FROM lines WHERE head = 1
    UNION ALL
    SELECT state_id, county_id, c.n, list_append(edges, tail), c.cost + l.cost
    FROM cuts c JOIN lines l USING (state_id, county_id)
    WHERE head = edges[-1] + 1
), best AS (
    FROM (FROM cuts WHERE edges[-1] = n QUALIFY cost <= min(cost) OVER (PARTITION BY state_id, county_id) + 1e-9)
    QUALIFY row_number() OVER (PARTITION BY state_id, county_id ORDER BY len(edges), edges) = 1
)
SELECT state_id, county_id, list_position(edges, head - 1) AS segment, first_year, last_year,
       (tail - head + 1)::INT AS n_years, exp(level) AS start_adm,
       exp(level + slope * (last_year - first_year)) AS end_adm
FROM best JOIN lines USING (state_id, county_id)
WHERE edges[list_position(edges, head - 1) + 1] = tail
