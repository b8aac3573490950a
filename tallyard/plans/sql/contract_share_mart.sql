SELECT contract_flag, spend::DECIMAL(28,2) AS amount_total, percent(spend, all_spend) AS share_pct
FROM (SELECT contract_flag, sum(amount) AS spend, (SELECT sum(amount) FROM clean_lines) AS all_spend
      FROM clean_lines
      GROUP BY contract_flag)
