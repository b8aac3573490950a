WITH item_years AS (
    SELECT category, item_id,
           sum(amount) FILTER (year(po_date) = 2024) AS a0, sum(qty_ordered) FILTER (year(po_date) = 2024) AS q0,
           sum(amount) FILTER (year(po_date) = 2025) AS a1, sum(qty_ordered) FILTER (year(po_date) = 2025) AS q1,
           (a1 * 100)::HUGEINT * q0 - (a0 * 100)::HUGEINT * q1 AS excess,
           (sign(excess) * ((2 * abs(excess) + q0) // (2 * q0)))::DECIMAL(34,0) * 0.01 AS effect
    FROM typed_lines
    WHERE year(po_date) IN (2024, 2025) AND item_id IS NOT NULL AND qty_ordered > 0 AND amount > 0
    GROUP BY category, item_id)
SELECT category, coalesce(sum(a0), 0)::DECIMAL(28,2) AS amount_before, coalesce(sum(a1), 0)::DECIMAL(28,2) AS amount_after,
       coalesce(sum(effect), 0)::DECIMAL(38,2) AS price_effect,
       coalesce(sum(a1 - a0 - effect), 0)::DECIMAL(38,2) AS quantity_effect,
       coalesce(sum(a1) FILTER (a0 IS NULL), 0)::DECIMAL(28,2) AS new_items_amount,
       coalesce(sum(a0) FILTER (a1 IS NULL), 0)::DECIMAL(28,2) AS dropped_items_amount
FROM item_years
GROUP BY category
