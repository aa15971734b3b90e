WITH pieces AS (
    SELECT *, y - lag(y) OVER (PARTITION BY report_id, page ORDER BY y) AS step
    FROM (SELECT DISTINCT * FROM report_fragments WHERE trim(text, ' ') <> '')
), lined AS (
    SELECT *, count(*) FILTER (step > 2) OVER (PARTITION BY report_id, page ORDER BY y) AS line FROM pieces
), kept AS (
    SELECT * FROM lined QUALIFY count(*) OVER (PARTITION BY report_id, page, line) >= 6
), edges AS (
    SELECT DISTINCT report_id, page, x0 AS edge FROM kept a
    WHERE NOT EXISTS (FROM kept b WHERE b.report_id = a.report_id AND b.page = a.page AND b.x0 < a.x0 AND b.x1 >= a.x0)
), texts AS (
    SELECT k.report_id, k.page, line, edge, string_agg(text, ' ' ORDER BY x0, x1, text) AS text
    FROM kept k ASOF JOIN edges e ON e.report_id = k.report_id AND e.page = k.page AND e.edge <= k.x0
    GROUP BY k.report_id, k.page, line, edge
)
SELECT report_id, page, rank() OVER (PARTITION BY report_id, page ORDER BY line)::INT AS row_no,
       list(coalesce(text, '') ORDER BY edge) AS cells
FROM (SELECT DISTINCT report_id, page, line FROM kept)
JOIN edges USING (report_id, page)
LEFT JOIN texts USING (report_id, page, line, edge)
GROUP BY report_id, page, line
