-- The full-width rows of planned pages, with their label, raw figures and parsed figures.
SELECT report_id, page, row_no, state_id, fy, landed_at, cells[1] AS county, cells[2:] AS raw,
       [regexp_replace(c, '[,$% \t\n\v\f\r]', '', 'g') FOR c IN cells[2:]] AS stripped,
       [CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(c AS DOUBLE))
             THEN TRY_CAST(c AS DOUBLE) / CASE WHEN place IN (5, 6) THEN 100 ELSE 1 END
        END FOR c, place IN stripped] AS figures
FROM report_rows
JOIN report_plan USING (report_id)
WHERE page BETWEEN first_page AND last_page AND len(cells) = 12
