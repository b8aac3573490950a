-- A full rebuild as of each extract.
WITH as_of_each_day AS (
    SELECT DISTINCT ON (day, po_line_id) day, amount,
           CASE WHEN contract_id IN (SELECT contract_id FROM contracts WHERE status = 'Действует') THEN 'in_contract'
                WHEN contract_id IS NOT NULL THEN 'expired' ELSE 'no_contract' END AS contract_flag
    FROM (SELECT DISTINCT extract_date AS day FROM po_line_updates)
    JOIN line_versions ON extract_date IS NULL OR extract_date <= day
    ORDER BY extract_date DESC NULLS LAST)
SELECT day AS extract_date, contract_flag, line_count, spend::DECIMAL(28,2) AS amount_total,
       percent(spend, all_spend) AS share_pct
FROM (SELECT *, sum(spend) OVER (PARTITION BY day) AS all_spend
      FROM (SELECT day, contract_flag, count(*) AS line_count, sum(amount) AS spend FROM as_of_each_day GROUP BY ALL))
