WITH live AS (
    FROM typed_lines WHERE po_status IS DISTINCT FROM 'Отменён' AND po_line_id IS NOT NULL AND po_date IS NOT NULL)
SELECT DISTINCT ON (this.po_line_id) this.po_line_id, supplier_id, this.amount, earlier.po_line_id AS earlier_line_id,
       (this.po_date - earlier.po_date)::INTEGER AS days_apart
FROM live this JOIN live earlier USING (supplier_id, dept_id, item_id, qty_ordered, unit_price)
WHERE earlier.po_id <> this.po_id AND this.po_date - earlier.po_date <= 7
  AND (earlier.po_date, earlier.po_line_id) < (this.po_date, this.po_line_id)
ORDER BY earlier.po_date DESC, earlier.po_line_id DESC
