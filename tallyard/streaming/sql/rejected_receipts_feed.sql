SELECT rejection.*, supplier_id, qty_rejected * unit_price::DECIMAL(38,2) AS rejected_value
FROM (SELECT DISTINCT receipt_id, po_line_id, COLUMNS('receipt_date')::DATE, COLUMNS('qty_rejected')::INTEGER,
             nullif(trim(COLUMNS('reject_reason'), ' '), '')
      FROM receipts_qc) rejection
LEFT JOIN typed_lines USING (po_line_id)
WHERE qty_rejected > 0
