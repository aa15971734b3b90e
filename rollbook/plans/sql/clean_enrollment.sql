-- uses: sheet_cells, winning_rules
SELECT office_id, school_year, row_no, s.state_id,
       coalesce(r.target, repeat('0', greatest(3 - length(printed_id), 0)) || printed_id) AS district_id, name,
       figures[1] AS adm_k, figures[2] AS adm_1st, figures[3] AS adm_2nd, figures[4] AS adm_3rd,
       figures[5] AS adm_4th, figures[6] AS adm_5th, figures[7] AS adm_6th, figures[8] AS adm_7th,
       figures[9] AS adm_8th, figures[10] AS adm_9th, figures[11] AS adm_10th, figures[12] AS adm_11th,
       figures[13] AS adm_12th, figures[14] AS adm_special, figures[15] AS adm_tot
FROM sheet_cells s
LEFT JOIN winning_rules r ON r.kind = 'district_id' AND r.state_id = s.state_id AND r.lookup = s.name
WHERE NOT regexp_matches(name, 'grand total|special school district|average daily membership')
