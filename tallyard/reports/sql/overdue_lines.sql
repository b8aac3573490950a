SELECT po_line_id, supplier_id, dept_id, (DATE '2025-12-31' - promised_delivery_date)::INTEGER AS days_overdue,
       short::BIGINT AS qty_outstanding, short::BIGINT * unit_price::DECIMAL(38,2) AS value_outstanding
FROM (SELECT *, qty_ordered - (SELECT ifnull(sum(qty_received), 0) FROM clean_receipts receipt
                               WHERE receipt.po_line_id = line.po_line_id
                                 AND receipt_date <= DATE '2025-12-31') AS short
      FROM typed_lines line)
WHERE po_status = 'Открыт' AND promised_delivery_date < DATE '2025-12-31' AND short > 0
