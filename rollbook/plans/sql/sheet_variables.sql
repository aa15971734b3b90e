-- The measures of a sheet by position.
SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS place
FROM (SELECT ['adm_k', 'adm_1st', 'adm_2nd', 'adm_3rd', 'adm_4th', 'adm_5th', 'adm_6th', 'adm_7th', 'adm_8th',
              'adm_9th', 'adm_10th', 'adm_11th', 'adm_12th', 'adm_special', 'adm_tot'] AS names)
