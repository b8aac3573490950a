SELECT mart, supplier_id,
       row_number() OVER (PARTITION BY mart
                          ORDER BY share DESC NULLS FIRST, volume DESC NULLS FIRST, supplier_id NULLS LAST) AS position
FROM (SELECT 'dm_q1_supplier_delay' AS mart, supplier_id, delayed_share_pct AS share, avg_delay_days AS volume
      FROM supplier_delay_mart
      UNION ALL
      SELECT 'dm_q2_supplier_rejects', supplier_id, reject_share_pct, qty_received_total
      FROM supplier_rejects_mart
      UNION ALL
      SELECT 'dm_q3_no_contract_suppliers', supplier_id, no_contract_share_pct, amount_no_contract
      FROM no_contract_suppliers_mart)
