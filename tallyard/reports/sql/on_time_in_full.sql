WITH due AS (
    SELECT supplier_id, po_id,
           qty_ordered <= (SELECT ifnull(sum(qty_accepted), 0) FROM clean_receipts receipt
                           WHERE receipt.po_line_id = line.po_line_id
                             AND receipt_date <= promised_delivery_date) AS passed
    FROM typed_lines line
    WHERE qty_ordered > 0 AND promised_delivery_date <= DATE '2025-12-31' AND po_status IS DISTINCT FROM 'Отменён')
SELECT *, percent(lines_passed, lines_due) AS passed_share_pct
FROM (SELECT supplier_id, count(*) AS lines_due, count(*) FILTER (passed) AS lines_passed,
             count(DISTINCT po_id) AS orders_due,
             count(DISTINCT po_id) - count(DISTINCT po_id) FILTER (NOT passed) AS orders_passed
      FROM due
      GROUP BY ALL)
