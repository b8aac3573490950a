SELECT supplier_id, spend::DECIMAL(28,2) AS amount_total, place AS position,
       percent(so_far, total) AS cumulative_share_pct,
       CASE WHEN so_far - spend < 0.80 * total THEN 'A' WHEN so_far - spend < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM (SELECT *, row_number() OVER largest_first AS place, sum(spend) OVER largest_first AS so_far,
             sum(spend) OVER () AS total
      FROM (SELECT supplier_id, sum(amount) AS spend FROM typed_lines GROUP BY ALL)
      WHERE supplier_id IS NOT NULL AND spend > 0
      WINDOW largest_first AS (ORDER BY spend DESC, supplier_id))
