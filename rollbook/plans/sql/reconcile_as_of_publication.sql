-- uses: clean_published_panel, winning_rules
-- The whole study is run again for every moment at which a report of the state appeared, and once for now.
WITH asked AS (
    SELECT report_id, page, row_no, state_id, fy, lower(county) AS county, adm, as_of, is_then,
           IF(is_then, epoch_us(as_of), 9223372036854775807) AS moment
    FROM clean_published_panel
    JOIN (SELECT report_id, min(landed_at) AS as_of FROM report_rows GROUP BY ALL) USING (report_id),
         (VALUES (true), (false)) sides(is_then)
), delivered AS MATERIALIZED (
    SELECT state_id, office_id, school_year, edition, row_no, cells, min(epoch_us(landed_at)) AS landed
    FROM (SELECT *, -9999999999 AS edition FROM sheet_rows UNION ALL BY NAME FROM sheet_reissues)
    GROUP BY ALL
), labelled AS (
    SELECT * EXCLUDE (cells), IF(len(cells) = 17, nullif(trim(cells[1], E' \t'), ''), NULL) AS printed_id,
           lower(nullif(trim(cells[-16], E' \t'), '')) AS name, trim(cells[-1], E' \t') AS figure
    FROM delivered WHERE row_no > 5 AND len(cells) IN (16, 17)
), districts AS MATERIALIZED (
    SELECT moment, s.state_id, school_year, name,
           coalesce(r.target, repeat('0', greatest(3 - length(printed_id), 0)) || printed_id) AS district_id,
           IF(regexp_full_match(figure, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(figure AS DOUBLE)), TRY_CAST(figure AS DOUBLE), NULL) AS adm_tot
    FROM labelled s
    JOIN (SELECT DISTINCT state_id, moment FROM asked) m ON m.state_id = s.state_id AND s.landed <= moment
    LEFT JOIN winning_rules r ON r.kind = 'district_id' AND r.state_id = s.state_id AND r.lookup = name
    WHERE NOT regexp_matches(name, 'grand total|special school district|average daily membership')
      AND NOT EXISTS (
          FROM (SELECT office_id, school_year, edition, min(landed) AS landed FROM delivered GROUP BY ALL) e
          WHERE e.office_id = s.office_id AND e.school_year = s.school_year AND e.edition > s.edition
            AND e.landed <= moment)
), filled AS (
    SELECT moment, state_id, school_year, district_id, adm_tot FROM districts WHERE district_id IS NOT NULL
    UNION ALL
    SELECT moment, state_id, school_year, k.district_id, adm_tot
    FROM districts d
    JOIN (SELECT DISTINCT moment, state_id, name, district_id FROM districts) k USING (moment, state_id, name)
    WHERE d.district_id IS NULL AND k.district_id IS NOT NULL
), deltas AS (
    SELECT state_id, school_year, district_id, sum(delta) AS delta
    FROM (SELECT state_id, school_year, district_id,
                 arg_min(IF(district_id = to_id, amount, -amount), transfer_id) AS delta
          FROM (SELECT *, unnest([from_id, to_id]) AS district_id FROM pupil_transfers) GROUP BY ALL
          UNION ALL
          SELECT state_id, school_year, district_id, first(delta ORDER BY priority, adjustment_id)
          FROM pupil_adjustments GROUP BY state_id, school_year, district_id, stage)
    GROUP BY ALL
), sums AS (
    SELECT moment, f.state_id, coalesce(r.target, district_id[:-2]) AS county_id, school_year,
           coalesce(sum(adm_tot + coalesce(delta, 0)), 0) AS pupils
    FROM filled f
    LEFT JOIN deltas USING (state_id, school_year, district_id)
    LEFT JOIN winning_rules r ON r.kind = 'county_id' AND r.state_id = f.state_id AND r.lookup = f.district_id
    GROUP BY ALL
), means AS (
    SELECT moment, state_id, county_id, school_year + 2 AS fy,
           IF(count(*) OVER latest = 3, avg(pupils) OVER latest, NULL) AS mean
    FROM sums WINDOW latest AS (PARTITION BY moment, state_id, county_id ORDER BY school_year ROWS 2 PRECEDING)
), spellings AS (
    SELECT DISTINCT moment, state_id, regexp_replace(name, ' county', '') AS county, district_id[:-2] AS county_id
    FROM (SELECT moment, state_id, name, district_id FROM districts WHERE district_id LIKE '%0'
          UNION
          SELECT moment, state_id, lookup, target FROM key_rules JOIN asked USING (state_id) WHERE kind = 'crosswalk')
), gaps AS (
    SELECT *, adm - round_even(round(mean, 6), 0) AS diff
    FROM asked JOIN spellings USING (moment, state_id, county) JOIN means USING (moment, state_id, county_id, fy)
)
SELECT report_id, page, row_no, county_id, state_id, fy, as_of, adm,
       max(diff) FILTER (is_then) AS diff_then, max(diff) FILTER (NOT is_then) AS diff_now,
       CASE WHEN count(*) = 1 THEN IF(bool_and(is_then), 'only_then', 'only_now')
            WHEN diff_then IS NOT DISTINCT FROM diff_now THEN 'same' ELSE 'revised' END AS status
FROM gaps
GROUP BY report_id, page, row_no, county_id, state_id, fy, as_of, adm
