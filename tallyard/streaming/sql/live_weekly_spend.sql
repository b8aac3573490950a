SELECT po_date - (isodow(po_date) - 1)::INTEGER AS week_start, contract_flag, count(*) AS line_count,
       ifnull(sum(amount), 0)::DECIMAL(28,2) AS amount_total
FROM clean_lines_once
WHERE po_date IS NOT NULL
GROUP BY ALL
