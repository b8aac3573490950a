WITH used (link, parent, id) AS (
    SELECT 'contracts.supplier_id', 'supplier', supplier_id FROM clean_contracts
    UNION ALL SELECT 'po_lines.supplier_id', 'supplier', supplier_id FROM typed_lines
    UNION ALL SELECT 'po_lines.dept_id', 'department', dept_id FROM typed_lines
    UNION ALL SELECT 'po_lines.contract_id', 'contract', contract_id FROM typed_lines
    UNION ALL SELECT 'receipts_qc.po_line_id', 'line', po_line_id FROM clean_receipts),
known (parent, id) AS (
    SELECT 'supplier', supplier_id FROM suppliers
    UNION SELECT 'department', dept_id FROM departments
    UNION SELECT 'contract', contract_id FROM contracts
    UNION SELECT 'line', po_line_id FROM po_lines),
missing AS (
    SELECT link, parent, id, count(*) AS row_count
    FROM used ANTI JOIN known USING (parent, id)
    WHERE id IS NOT NULL
    GROUP BY ALL)
SELECT link, id AS missing_key, row_count,
       EXISTS (FROM known
               WHERE known.parent = missing.parent
                 AND translate(trim(known.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                   = translate(trim(missing.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       ) AS near_match
FROM missing
