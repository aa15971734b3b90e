-- uses: district_directory
WITH RECURSIVE links AS (
    SELECT DISTINCT state_id, a.district_id AS here, b.district_id AS there
    FROM district_directory a JOIN district_directory b USING (state_id, name)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.state_id, r.here, l.there FROM reach r JOIN links l ON l.state_id = r.state_id AND l.here = r.there
), lineages AS (
    SELECT state_id, here AS district_id, min(there) AS lineage_id FROM reach GROUP BY ALL
)
SELECT state_id, name, district_id, lineage_id,
       count(DISTINCT district_id) OVER lineage AS n_ids, count(DISTINCT name) OVER lineage AS n_names,
       min(first_year) OVER lineage AS first_year, max(last_year) OVER lineage AS last_year
FROM district_directory
JOIN lineages USING (state_id, district_id)
WINDOW lineage AS (PARTITION BY state_id, lineage_id)
