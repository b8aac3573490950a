-- Each supplier's least record of each day.
SELECT supplier_id, day, nullif(trim(COLUMNS('supplier_name|status|payment_terms'), ' '), '')
FROM (SELECT DISTINCT ON (supplier_id, day) *
      FROM (SELECT *, updated_at::DATE AS day FROM suppliers WHERE supplier_id IS NOT NULL AND updated_at IS NOT NULL)
      ORDER BY COLUMNS(*) NULLS LAST)
