-- The updates that can be applied, each once.
SELECT DISTINCT * FROM directory_updates
WHERE estab_id IS NOT NULL AND changed_at IS NOT NULL
  AND (change_type = 'close' OR change_type IN ('open', 'modify') AND cve_ent IS NOT NULL)
