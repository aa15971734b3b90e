-- uses: listed_files
SELECT office_id, regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS n_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM listed_files
GROUP BY ALL
