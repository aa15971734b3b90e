-- uses: matched_panel, county_rolling_adm
SELECT m.*, school_year, adm_calculated, adm - round_even(round(adm_calculated, 6), 0) AS diff,
       CASE WHEN round_even(round(adm, 6), 0) <> 0 THEN 100 * diff / round_even(round(adm, 6), 0)
            WHEN diff > 0 THEN 'inf'::DOUBLE WHEN diff < 0 THEN '-inf'::DOUBLE END AS pct_diff
FROM matched_panel m
JOIN county_rolling_adm USING (state_id, county_id, fy)
