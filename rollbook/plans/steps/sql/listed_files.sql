SELECT office_id, path, modified_at, size_bytes, count(*) OVER file AS n_sightings
FROM file_listing
WINDOW file AS (PARTITION BY office_id, path)
QUALIFY row_number() OVER (file ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) = 1
