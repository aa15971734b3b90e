-- uses: ledger_audit
SELECT state_id, school_year,
       count(*) FILTER (kind = 'transfer_in') AS n_transfers,
       count(*) FILTER (kind = 'transfer_in' AND net <> 0) AS n_unbalanced,
       coalesce(sum(effect) FILTER (kind = 'transfer_in'), 0) AS moved_in,
       coalesce(sum(effect) FILTER (kind = 'transfer_out'), 0) AS moved_out,
       round(moved_in + moved_out, 6) AS net_transfer,
       coalesce(sum(effect) FILTER (kind = 'adjustment'), 0) AS added,
       net_transfer = 0 AS conserved
FROM (SELECT *, sum(effect) OVER (PARTITION BY entry_id, kind = 'adjustment') AS net FROM ledger_audit)
GROUP BY state_id, school_year
