WITH by_line AS (
    SELECT supplier_id, count(DISTINCT po_id) AS order_count, sum(amount) AS spend,
           ifnull(sum(amount) FILTER (contract_id IS NULL), 0) AS uncovered,
           count(arrival.po_line_id) AS delivered, count(*) FILTER (arrived > promised_delivery_date) AS late
    FROM typed_lines line LEFT JOIN last_arrivals arrival ON arrival.po_line_id = line.po_line_id
    GROUP BY ALL),
by_receipt AS (
    SELECT supplier_id AS sender, sum(qty_received) AS received, sum(qty_rejected) AS rejected,
           sum(qty_rejected * unit_price::DECIMAL(28,2)) AS rejected_value
    FROM typed_lines JOIN clean_receipts USING (po_line_id)
    GROUP BY ALL)
SELECT supplier_id, supplier_name, status, order_count, spend::DECIMAL(28,2) AS amount_total,
       percent(late, delivered) AS delayed_share_pct, percent(rejected, received) AS reject_share_pct,
       percent(uncovered, spend) AS no_contract_share_pct, rejected_value
FROM by_line
LEFT JOIN clean_suppliers USING (supplier_id)
LEFT JOIN by_receipt ON sender IS NOT DISTINCT FROM by_line.supplier_id
