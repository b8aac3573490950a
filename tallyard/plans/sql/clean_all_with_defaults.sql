SELECT 'suppliers' AS table_name, count(*) AS row_count, NULL::BIGINT AS marked_count FROM clean_suppliers
UNION ALL SELECT 'departments', count(*), NULL FROM clean_departments
UNION ALL SELECT 'contracts', count(*), count(*) FILTER (ifnull(agreed_lead_time_days, 0) = 0) FROM clean_contracts
UNION ALL SELECT 'po_lines', count(*), count(*) FILTER (contract_flag = 'in_contract') FROM clean_lines_once
UNION ALL SELECT 'receipts_qc', count(*), count(*) FILTER (is_rejected IS NOT TRUE) FROM clean_receipts
