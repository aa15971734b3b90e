-- uses: clean_enrollment, sheet_cells, sheet_variables, panel_values
WITH cells AS (
    SELECT 'sheet' AS source, school_year AS period, variable, figures[place] AS value, raw[place] AS text
    FROM sheet_cells
    SEMI JOIN clean_enrollment USING (office_id, school_year, row_no)
    JOIN sheet_variables ON place <= len(figures)
    UNION ALL
    SELECT 'report', fy, variable, value, text FROM panel_values
), judged AS (
    SELECT *, trim(coalesce(text, ''), E' \t') = '' AS blank, value IS NULL AND NOT blank AS unparsed FROM cells
), commonest AS (
    SELECT source, period, variable, text AS top_text FROM judged WHERE unparsed
    GROUP BY source, period, variable, text
    QUALIFY row_number() OVER (PARTITION BY source, period, variable ORDER BY count(*) DESC, text) = 1
)
SELECT source, period, variable, count(*) AS n_cells, count(*) FILTER (blank) AS n_blank,
       count(*) FILTER (unparsed) AS n_unparsed, top_text
FROM judged
LEFT JOIN commonest USING (source, period, variable)
GROUP BY ALL
