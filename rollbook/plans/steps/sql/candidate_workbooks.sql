SELECT DISTINCT office_id, path, string_split(path, '/')[-1] AS file_name
FROM file_listing
WHERE file_name ILIKE '%table 7%'
