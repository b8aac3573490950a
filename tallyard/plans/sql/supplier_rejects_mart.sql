SELECT supplier_id, supplier_name, received::BIGINT AS qty_received_total, rejected::BIGINT AS qty_rejected_total,
       percent(rejected, received) AS reject_share_pct
FROM (SELECT supplier_id, sum(qty_received) AS received, sum(qty_rejected) AS rejected
      FROM clean_lines JOIN clean_receipts USING (po_line_id)
      GROUP BY ALL)
LEFT JOIN clean_suppliers USING (supplier_id)
