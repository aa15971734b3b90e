-- uses: clean_enrollment
SELECT state_id, name, list_sort(list_distinct(list(district_id))) AS district_ids,
       count(DISTINCT district_id) AS n_ids, count(*) FILTER (district_id IS NULL) AS n_rows_without_id,
       n_rows_without_id * (n_ids - 1) AS extra_rows,
       coalesce(sum(adm_tot) FILTER (district_id IS NULL), 0) * (n_ids - 1) AS extra_adm
FROM clean_enrollment
GROUP BY state_id, name
HAVING n_ids >= 2
