-- Every stored line, and every version that a daily extract gives it.
SELECT *, NULL::DATE AS extract_date FROM typed_lines
UNION ALL BY NAME
SELECT po_id, po_line_id, supplier_id, dept_id,
       nullif(trim(COLUMNS('contract_id|site|buyer|^item_|category|uom|po_status'), ' '), ''),
       COLUMNS('qty_ordered')::INTEGER,
       COLUMNS('unit_price|amount')::DECIMAL(18,2),
       COLUMNS('_date$')::DATE
FROM (SELECT DISTINCT ON (po_line_id, extract_date) *
      FROM checked_line_updates
      WHERE po_line_id IS NOT NULL AND faults = []
      ORDER BY COLUMNS(*) NULLS LAST)
