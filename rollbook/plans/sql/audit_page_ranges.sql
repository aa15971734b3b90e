SELECT report_id, state_id, fy, greatest(last_page - first_page + 1, 0)::BIGINT AS pages_planned,
       pages_planned - count(DISTINCT page) FILTER (inside) AS pages_missing,
       count(*) FILTER (inside) AS rows_inside,
       count(*) FILTER (inside AND len(cells) <> 12) AS rows_wrong_width,
       count(*) FILTER (NOT inside AND len(cells) = 12) AS table_rows_outside,
       CASE WHEN count(page) = 0 THEN 'no_rows'
            WHEN pages_missing + rows_wrong_width + table_rows_outside = 0 THEN 'ok' ELSE 'check' END AS status
FROM (SELECT *, page BETWEEN first_page AND last_page AS inside
      FROM report_plan LEFT JOIN report_rows USING (report_id))
GROUP BY report_id, state_id, fy, first_page, last_page
