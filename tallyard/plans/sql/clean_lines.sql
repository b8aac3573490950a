-- Order lines, once per staged row of their contract, without the load time.
SELECT line.*,
       if(line.contract_id IS NULL, 'no_contract', if(status = 'Действует', 'in_contract', 'expired')) AS contract_flag
FROM typed_lines line LEFT JOIN contracts USING (contract_id)
