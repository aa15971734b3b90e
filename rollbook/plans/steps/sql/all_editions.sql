SELECT * FROM sheet_rows UNION ALL BY NAME SELECT * FROM sheet_reissues
