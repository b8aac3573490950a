SELECT supplier_id, lines_total, lines_delayed, quotient(days, lines_total) AS avg_delay_days, max_delay_days
FROM (SELECT supplier_id, count(*) AS lines_total, count(*) FILTER (delay_days > 0) AS lines_delayed,
             sum(delay_days) AS days, max(delay_days) AS max_delay_days
      FROM line_delivery_facts
      WHERE receipt_count > 0
      GROUP BY ALL)
