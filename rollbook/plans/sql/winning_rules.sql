-- The first entered of each set of contradicting key rules.
SELECT state_id, kind, lookup, target
FROM key_rules
QUALIFY row_number() OVER (PARTITION BY state_id, kind, lookup ORDER BY rule_id) = 1
