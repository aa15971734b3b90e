WITH paths AS (
    SELECT DISTINCT office_id, string_split(path, '/') AS segments FROM file_listing
), folders AS (
    SELECT office_id, array_to_string(segments[1:least(len(segments) - 1, 3)], '/') AS folder,
           array_to_string(segments[1:2], '/') AS year_folder, len(segments) >= 4 AS nested,
           count(*) FILTER (len(segments) <= 4) AS n_files
    FROM paths WHERE segments[1] = 'enrollment' AND len(segments) >= 3 GROUP BY ALL
)
SELECT * FROM folders
QUALIFY nested = bool_or(nested) OVER (PARTITION BY office_id, year_folder)
