SELECT dept_id,
       CASE WHEN line.contract_id IS NULL THEN 'no_contract'
            WHEN cited.contract_id IS NULL THEN 'unknown_contract'
            WHEN ifnull(line.supplier_id <> cited.supplier_id, true) THEN 'other_supplier'
            WHEN po_date IS NULL THEN 'undated'
            WHEN po_date < start_date THEN 'before_start'
            WHEN po_date > end_date THEN 'after_end'
            ELSE 'covered' END AS verdict,
       count(*) AS line_count, ifnull(sum(amount), 0)::DECIMAL(28,2) AS amount_total
FROM typed_lines line LEFT JOIN clean_contracts cited ON cited.contract_id = line.contract_id
GROUP BY ALL
