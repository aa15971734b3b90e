-- uses: reconcile_adm
SELECT * FROM reconcile_adm WHERE pct_diff <> 0
