-- uses: named_cells
SELECT * FROM named_cells WHERE county NOT IN ('County Area', '')
