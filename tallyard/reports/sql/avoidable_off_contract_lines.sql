SELECT po_line_id, supplier_id, dept_id, amount, count(*) AS fitting_count,
       first(fit.contract_id ORDER BY start_date DESC, fit.contract_id) AS suggested_contract_id
FROM typed_lines line JOIN clean_contracts fit USING (supplier_id, category)
WHERE line.contract_id IS NULL AND fit.contract_id IS NOT NULL
  AND po_date BETWEEN start_date AND ifnull(end_date, po_date)
GROUP BY ALL
