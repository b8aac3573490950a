SELECT supplier_id, count(*) AS lines_multiplied, sum(extra)::BIGINT AS extra_rows,
       sum(amount::DECIMAL(28,2) * extra)::DECIMAL(28,2) AS amount_overstated
FROM (SELECT po_line_id, supplier_id, amount, count(*) - 1 AS extra FROM clean_lines GROUP BY ALL)
WHERE extra > 0
GROUP BY ALL
