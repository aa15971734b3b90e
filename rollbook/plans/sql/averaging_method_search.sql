-- uses: matched_panel, county_year_totals
WITH histories AS (
    SELECT state_id, county_id, school_year,
           list(adm) OVER (PARTITION BY state_id, county_id ORDER BY school_year) AS sums
    FROM county_year_totals
), means AS (
    SELECT state_id, county_id, school_year + year_shift AS fy, window_rows, year_shift,
           round_even(round(list_avg(sums[-window_rows:]), 6), 0) AS mean
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS year_shift
          FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS window_rows FROM histories))
    WHERE len(sums) >= window_rows
)
SELECT state_id, window_rows, year_shift, count(*) AS n_compared, count(*) FILTER (adm = mean) AS n_equal,
       avg(abs(adm - mean)) AS mean_abs_diff,
       row_number() OVER (PARTITION BY state_id ORDER BY n_equal DESC, window_rows, year_shift) = 1 AS is_best
FROM matched_panel
JOIN means USING (state_id, county_id, fy)
WHERE adm IS NOT NULL
GROUP BY state_id, window_rows, year_shift
