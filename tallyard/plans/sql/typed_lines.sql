-- Each order line's least record.
SELECT po_id, po_line_id, COLUMNS('po_date')::DATE, supplier_id,
       nullif(trim(COLUMNS('contract_id'), ' '), ''), dept_id,
       nullif(trim(COLUMNS('site|buyer|^item_|category|uom'), ' '), ''),
       COLUMNS('qty_ordered')::INTEGER,
       COLUMNS('unit_price|amount')::DECIMAL(18,2),
       COLUMNS('_delivery_date$')::DATE,
       nullif(trim(COLUMNS('po_status'), ' '), '')
FROM (SELECT DISTINCT ON (po_line_id) * FROM po_lines ORDER BY COLUMNS(*) NULLS LAST)
