WITH prices AS (
    SELECT category, item_id, date_trunc('month', po_date)::DATE AS order_month, sum(qty_ordered) AS quantity,
           sum(unit_price::DECIMAL(38,2) * qty_ordered) / sum(qty_ordered) AS price
    FROM typed_lines
    WHERE category IS NOT NULL AND item_id IS NOT NULL AND po_date IS NOT NULL AND unit_price > 0 AND qty_ordered > 0
    GROUP BY ALL)
SELECT *, 100 * product(price_link) OVER (PARTITION BY category ORDER BY order_month) AS price_index
FROM (SELECT this.category, this.order_month, count(last.price) AS matched_items,
             ifnull(sum(this.price * last.quantity) / sum(last.price * last.quantity), 1) AS price_link
      FROM prices this
      LEFT JOIN prices last ON last.category = this.category AND last.item_id = this.item_id
                           AND last.order_month = this.order_month - INTERVAL 1 MONTH
      GROUP BY ALL)
