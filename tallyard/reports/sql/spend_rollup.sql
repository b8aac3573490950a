SELECT depth::INTEGER AS depth,
       if(depth >= 1, date_trunc('month', po_date)::DATE, NULL) AS order_month,
       if(depth >= 2, line.plant, NULL) AS plant,
       if(depth >= 3, line.dept_id, NULL) AS dept_id,
       if(depth >= 4, line.buyer, NULL) AS buyer,
       count(*) AS line_count,
       ifnull(sum(amount), 0)::DECIMAL(28,2) AS amount_total,
       ifnull(sum(amount) FILTER (contract_id IS NULL), 0)::DECIMAL(28,2) AS amount_no_contract
FROM (SELECT *, unnest(range(5)) AS depth FROM typed_lines LEFT JOIN clean_departments USING (dept_id)) line
GROUP BY 1, 2, 3, 4, 5
