-- uses: dedupe_published_panel
WITH known AS (
    SELECT state_id, county, fy, prop_pp, sales_pp, pci FROM dedupe_published_panel
    WHERE prop_pp + sales_pp + pci IS NOT NULL
)
SELECT a.state_id, a.county, a.fy, a.prop_pp, a.sales_pp, a.pci, count(b.fy) = 0 AS in_all_states
FROM known a
LEFT JOIN known b ON b.fy = a.fy AND b.prop_pp >= a.prop_pp AND b.sales_pp >= a.sales_pp AND b.pci >= a.pci
    AND [b.prop_pp, b.sales_pp, b.pci] != [a.prop_pp, a.sales_pp, a.pci]
GROUP BY ALL
HAVING count(*) FILTER (b.state_id = a.state_id) = 0
