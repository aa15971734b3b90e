WITH widths AS (
    SELECT office_id, school_year, len(cells)::INT AS width, count(*) AS n FROM sheet_rows WHERE row_no > 5 GROUP BY ALL
), sheets AS (
    SELECT office_id, school_year, sum(n) OVER (PARTITION BY office_id, school_year)::BIGINT AS n_rows, width,
           n_rows - n AS n_other_width
    FROM widths
    QUALIFY row_number() OVER (PARTITION BY office_id, school_year ORDER BY n DESC, width DESC) = 1
)
SELECT *, CASE width WHEN 17 THEN 'with_id' WHEN 16 THEN 'without_id' ELSE 'unknown' END AS layout,
       lag(school_year) OVER office AS previous_year, lag(width) OVER office AS previous_width,
       previous_width IS NOT NULL AND previous_width <> width AS changed
FROM sheets
WINDOW office AS (PARTITION BY office_id ORDER BY school_year)
