SELECT table_name, row_count, total::DECIMAL(28,2) AS control_total
FROM (SELECT 'dm_q1_supplier_delay', count(*), sum(lines_total)::BIGINT FROM supplier_delay_mart
      UNION ALL SELECT 'dm_q2_supplier_rejects', count(*), sum(qty_rejected_total)::BIGINT FROM supplier_rejects_mart
      UNION ALL SELECT 'dm_q2_supplier_reject_reasons', count(*), sum(qty_rejected_total)::BIGINT
                FROM reject_reasons_mart
      UNION ALL SELECT 'dm_q3_contract_share', count(*), sum(amount_total) FROM contract_share_mart
      UNION ALL SELECT 'dm_q3_no_contract_suppliers', count(*), sum(amount_no_contract) FROM no_contract_suppliers_mart
      UNION ALL SELECT 'dm_q3_no_contract_depts', count(*), sum(amount_no_contract) FROM no_contract_departments_mart
) AS marts (table_name, row_count, total)
