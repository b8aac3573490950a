-- Each supplier's newest record, without the load time.
SELECT supplier_id,
       nullif(trim(COLUMNS(* EXCLUDE (supplier_id, created_at, updated_at)), ' '), ''),
       COLUMNS(['created_at', 'updated_at'])::DATE
FROM (SELECT DISTINCT ON (supplier_id) * FROM suppliers ORDER BY updated_at DESC NULLS FIRST, COLUMNS(*) NULLS LAST)
