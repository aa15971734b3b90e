WITH offices AS (
    SELECT office_id, paths, reports, len(paths) AS n_files, coalesce(len(reports), 0) AS n_planned
    FROM (SELECT office_id, list(DISTINCT path ORDER BY path) AS paths FROM file_listing
          WHERE regexp_full_match(path, 'reports/[^/]*') GROUP BY ALL)
    LEFT JOIN (SELECT office_id, list(report_id ORDER BY fy, report_id) AS reports FROM report_plan GROUP BY ALL)
        USING (office_id)
), pairs AS (
    SELECT generate_subscripts(paths, 1)::INT AS position, unnest(paths) AS path, unnest(reports) AS report_id,
           n_files, n_planned
    FROM offices WHERE n_files = n_planned
)
SELECT office_id, position, path, report_id, fy, first_page, last_page, n_files, n_planned, 'ok' AS status
FROM pairs JOIN report_plan USING (report_id)
UNION ALL
SELECT office_id, 0, NULL, NULL, NULL, NULL, NULL, n_files, n_planned, 'count_mismatch'
FROM offices WHERE n_files <> n_planned
