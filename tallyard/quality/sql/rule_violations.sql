SELECT 'amount_mismatch' AS rule, po_line_id AS record_key
FROM typed_lines WHERE amount <> qty_ordered * unit_price::DECIMAL(28,2)
UNION ALL
SELECT 'foreign_contract', po_line_id
FROM typed_lines line JOIN clean_contracts cited USING (contract_id) WHERE line.supplier_id <> cited.supplier_id
UNION ALL
SELECT 'ends_before_start', contract_id FROM clean_contracts WHERE end_date < start_date
UNION ALL
SELECT 'quantity_mismatch', receipt_id FROM clean_receipts WHERE qty_accepted::BIGINT + qty_rejected <> qty_received
UNION ALL
SELECT 'before_order', receipt_id FROM clean_receipts JOIN typed_lines USING (po_line_id) WHERE receipt_date < po_date
UNION ALL
SELECT 'cancelled_line', receipt_id FROM clean_receipts JOIN typed_lines USING (po_line_id) WHERE po_status = 'Отменён'
UNION ALL
SELECT 'wrong_order', receipt_id
FROM clean_receipts receipt JOIN typed_lines line USING (po_line_id) WHERE receipt.po_id <> line.po_id
