SELECT po_line_id, supplier_id, po_date, buyer, amount, day AS status_date
FROM (SELECT DISTINCT ON (po_line_id) *
      FROM typed_lines JOIN daily_supplier_records USING (supplier_id)
      WHERE day <= po_date
      ORDER BY day DESC)
WHERE status = 'Заблокирован'
