-- Every cell of the five raw tables, with its row's business key and whole content.
SELECT table_name, key_value, whole_row::VARCHAR AS whole_row,
       unnest(json_keys(whole_row)) AS column_name,
       generate_subscripts(json_keys(whole_row), 1) AS column_no,
       unnest(json_extract_string(whole_row, '$.*')) AS value
FROM (SELECT 'suppliers' AS table_name, supplier_id AS key_value, to_json(t) AS whole_row FROM suppliers t
      UNION ALL SELECT 'departments', dept_id, to_json(t) FROM departments t
      UNION ALL SELECT 'contracts', contract_id, to_json(t) FROM contracts t
      UNION ALL SELECT 'po_lines', po_line_id, to_json(t) FROM po_lines t
      UNION ALL SELECT 'receipts_qc', receipt_id, to_json(t) FROM receipts_qc t)
