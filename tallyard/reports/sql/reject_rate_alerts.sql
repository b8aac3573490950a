SELECT supplier_id, receipt_month, n AS receipt_count, x AS rejected_count, all_x / all_n AS usual_share,
       usual_share + 3 * sqrt(usual_share * (1 - usual_share) / n) AS upper_limit
FROM (SELECT *, sum(n) OVER (PARTITION BY supplier_id) AS all_n, sum(x) OVER (PARTITION BY supplier_id) AS all_x
      FROM (SELECT supplier_id, date_trunc('month', receipt_date)::DATE AS receipt_month,
                   count(*) AS n, count(*) FILTER (is_rejected) AS x
            FROM typed_lines JOIN clean_receipts USING (po_line_id)
            WHERE supplier_id IS NOT NULL AND receipt_date IS NOT NULL AND qty_rejected IS NOT NULL
            GROUP BY ALL))
WHERE n >= 3 AND x * all_n > all_x * n
  AND (x * all_n - all_x * n) * (x * all_n - all_x * n) > 9 * n * all_x * (all_n - all_x)
