-- The day of each line's latest receipt.
SELECT po_line_id, max(receipt_date) AS arrived FROM clean_receipts GROUP BY ALL
