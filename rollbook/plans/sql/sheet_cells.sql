-- The data rows of known width, with their labels, raw figures and parsed figures.
SELECT office_id, school_year, row_no, state_id, landed_at,
       CASE WHEN len(cells) = 17 THEN nullif(trim(cells[1], E' \t'), '') END AS printed_id,
       lower(nullif(trim(cells[-16], E' \t'), '')) AS name,
       cells[-15:] AS raw,
       [CASE WHEN regexp_full_match(trim(c, E' \t'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(c AS DOUBLE)) THEN TRY_CAST(c AS DOUBLE) END FOR c IN cells[-15:]] AS figures
FROM sheet_rows
WHERE row_no > 5 AND len(cells) IN (16, 17)
