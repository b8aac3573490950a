SELECT supplier_id, place::INTEGER AS position, reason AS reject_reason, rejected::BIGINT AS qty_rejected_total,
       percent(rejected, all_rejected) AS share_pct
FROM (SELECT *, sum(rejected) OVER (PARTITION BY supplier_id) AS all_rejected,
             row_number() OVER (PARTITION BY supplier_id ORDER BY rejected DESC, reason) AS place
      FROM (SELECT supplier_id, ifnull(reject_reason, 'НЕ УКАЗАНО') AS reason, sum(qty_rejected) AS rejected
            FROM typed_lines JOIN clean_receipts USING (po_line_id)
            WHERE is_rejected
            GROUP BY ALL))
WHERE place <= 3
