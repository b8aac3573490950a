-- Each contract's least record, without the load time.
SELECT contract_id, supplier_id,
       nullif(trim(COLUMNS(['contract_no', 'category', 'currency']), ' '), ''),
       COLUMNS('agreed_lead_time_days')::INTEGER,
       nullif(trim(COLUMNS('payment_terms'), ' '), ''),
       COLUMNS('_date$')::DATE,
       nullif(trim(COLUMNS('status'), ' '), '')
FROM (SELECT DISTINCT ON (contract_id) * FROM contracts ORDER BY COLUMNS(*) NULLS LAST)
