WITH medians AS (
    SELECT item_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM typed_lines
    WHERE unit_price > 0
    GROUP BY item_id
    HAVING count(*) >= 5)
SELECT po_line_id, item_id, supplier_id, unit_price, median_price,
       (unit_price::DECIMAL(38,2) - median_price) * qty_ordered AS excess_amount
FROM typed_lines JOIN medians USING (item_id)
WHERE unit_price > 0 AND abs(unit_price - median_price) > least(unit_price, median_price)
