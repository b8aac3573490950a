WITH running AS (
    SELECT *, sum(qty_received) OVER (PARTITION BY po_line_id ORDER BY receipt_date NULLS LAST) AS so_far
    FROM clean_receipts)
SELECT line.po_line_id, supplier_id, qty_ordered, count(receipt.po_line_id) AS receipt_count,
       ifnull(sum(receipt.qty_received), 0)::BIGINT AS qty_received,
       ifnull(sum(receipt.qty_rejected), 0)::BIGINT AS qty_rejected,
       min(receipt_date) AS first_receipt_date, max(receipt_date) AS last_receipt_date,
       min(receipt_date) FILTER (so_far >= qty_ordered AND qty_ordered > 0) AS completed_date,
       (max(greatest(receipt_date - promised_delivery_date, 0)) FILTER (receipt.po_line_id IS NOT NULL))::INTEGER
           AS delay_days
FROM typed_lines line LEFT JOIN running receipt ON receipt.po_line_id = line.po_line_id
GROUP BY ALL
