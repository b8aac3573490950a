SELECT dept_id, dept_name, uncovered::DECIMAL(28,2) AS amount_no_contract,
       spend::DECIMAL(28,2) AS amount_total, percent(uncovered, spend) AS no_contract_share_pct
FROM (SELECT dept_id, sum(amount) FILTER (contract_id IS NULL) AS uncovered, sum(amount) AS spend
      FROM clean_lines
      GROUP BY ALL)
LEFT JOIN clean_departments USING (dept_id)
WHERE uncovered > 0
