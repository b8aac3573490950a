-- Order lines, once each, without the load time.
SELECT *, CASE WHEN contract_id IN (SELECT contract_id FROM contracts WHERE status = 'Действует') THEN 'in_contract'
               WHEN contract_id IS NOT NULL THEN 'expired' ELSE 'no_contract' END AS contract_flag
FROM typed_lines
