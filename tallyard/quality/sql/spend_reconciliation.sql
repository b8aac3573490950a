WITH entries (day, amount, staged, kept, counted) AS (
    SELECT TRY_CAST(po_date AS DATE), TRY_CAST(amount AS DECIMAL(18,2)), 1, 0, 0 FROM po_lines
    UNION ALL SELECT po_date, amount, 0, 1, 0 FROM typed_lines
    UNION ALL SELECT po_date, amount, 0, 0, 1 FROM clean_lines)
SELECT order_month, sum(COLUMNS('staged|discarded|multiplied|mart'))::BIGINT AS '\0_rows',
       sum(spend * COLUMNS('staged|discarded|multiplied|mart'))::DECIMAL(28,2) AS '\0_amount'
FROM (SELECT date_trunc('month', day)::DATE AS order_month, ifnull(amount, 0) AS spend,
             staged, staged - kept AS discarded, counted - kept AS multiplied, counted AS mart
      FROM entries)
GROUP BY order_month
