SELECT item_id, supplier_count, total::DECIMAL(28,2) AS amount_total, top_supplier_id,
       percent(top_spend, total) AS top_share_pct, concentration
FROM (SELECT item_id, total, count(*) AS supplier_count, max(spend) AS top_spend,
             first(supplier_id ORDER BY spend DESC, supplier_id) AS top_supplier_id,
             sum(pow(spend / total, 2)) AS concentration
      FROM (SELECT item_id, supplier_id, sum(amount) AS spend, sum(spend) OVER (PARTITION BY item_id) AS total
            FROM typed_lines
            WHERE item_id IS NOT NULL AND supplier_id IS NOT NULL AND amount > 0
            GROUP BY item_id, supplier_id)
      GROUP BY ALL)
