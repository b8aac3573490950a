SELECT supplier_id, supplier_name, reason AS reject_reason, rejected::BIGINT AS qty_rejected_total
FROM (SELECT supplier_id, ifnull(reject_reason, 'НЕ УКАЗАНО') AS reason, sum(qty_rejected) AS rejected
      FROM clean_lines JOIN clean_receipts USING (po_line_id)
      GROUP BY ALL)
LEFT JOIN clean_suppliers USING (supplier_id)
