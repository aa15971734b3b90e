-- uses: resolve_data_dirs
WITH matches AS (
    SELECT office_id, regexp_replace(path, '/[^/]*$', '') AS folder, count(DISTINCT path) AS n, min(path) AS found
    FROM file_listing WHERE string_split(path, '/')[-1] ILIKE '%table 7%' GROUP BY ALL
), placed AS (
    SELECT office_id, folder, row_number() OVER (PARTITION BY office_id ORDER BY folder)::INT AS position,
           count(*) OVER (PARTITION BY office_id) = 13 AS complete
    FROM resolve_data_dirs
)
SELECT office_id, folder, position, CASE WHEN complete THEN 2011 + position END AS school_year,
       coalesce(n, 0) AS n_matches, CASE WHEN n = 1 THEN found END AS path,
       CASE WHEN NOT complete THEN 'count_mismatch' WHEN n IS NULL THEN 'no_match'
            WHEN n > 1 THEN 'several_matches' ELSE 'ok' END AS status
FROM placed
LEFT JOIN matches USING (office_id, folder)
