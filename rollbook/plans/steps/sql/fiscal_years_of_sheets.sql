SELECT DISTINCT state_id, office_id, school_year, school_year + 2 AS fy FROM sheet_rows
