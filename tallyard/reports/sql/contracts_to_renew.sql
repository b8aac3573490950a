WITH terms AS (
    FROM clean_contracts
    WHERE contract_id IS NOT NULL AND supplier_id IS NOT NULL AND start_date <= ifnull(end_date, DATE 'infinity')),
recent AS (
    SELECT contract_id AS cited, amount
    FROM typed_lines
    WHERE year(po_date) = 2025 AND po_status IS DISTINCT FROM 'Отменён')
SELECT contract_id, supplier_id, category, end_date, (end_date - DATE '2025-12-31')::INTEGER AS days_left,
       count(cited) AS recent_lines, ifnull(sum(amount), 0)::DECIMAL(28,2) AS recent_amount
FROM terms this LEFT JOIN recent ON cited = contract_id
WHERE start_date <= DATE '2025-12-31' AND days_left BETWEEN 0 AND 90
  AND NOT EXISTS (FROM terms other
                  WHERE other.supplier_id = this.supplier_id AND other.category IS NOT DISTINCT FROM this.category
                    AND ifnull(other.end_date > this.end_date, true))
GROUP BY ALL
