-- uses: panel_values
SELECT state_id, fy, variable, count(value) AS n_values, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM panel_values
GROUP BY ALL
