-- uses: row_layouts
SELECT office_id, school_year, row_no, printed_id,
       lpad(printed_id, greatest(length(printed_id), 3)::INT, '0') AS padded_id
FROM row_layouts
