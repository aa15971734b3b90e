WITH marked AS (
    SELECT *, epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY office_id ORDER BY landed_at) AS wait
    FROM sheet_rows
), numbered AS (
    SELECT *, count(*) FILTER (wait > 86400000000) OVER (PARTITION BY office_id ORDER BY landed_at) AS delivery
    FROM marked
)
SELECT office_id, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS n_rows,
       count(DISTINCT school_year) AS n_sheets,
       count(*) FILTER (year(make_timestamp(epoch_us(landed_at))) > school_year + 1) AS n_overdue
FROM numbered
GROUP BY office_id, delivery
