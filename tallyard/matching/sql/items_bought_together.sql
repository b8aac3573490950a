WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_orders
    FROM (SELECT DISTINCT po_id, item_id FROM typed_lines WHERE po_id IS NOT NULL AND item_id IS NOT NULL))
SELECT *, orders_both * (SELECT count(DISTINCT po_id) FROM contents) / (orders_a * orders_b) AS lift
FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_both,
             a.item_orders AS orders_a, b.item_orders AS orders_b
      FROM contents a JOIN contents b USING (po_id)
      WHERE a.item_id < b.item_id
      GROUP BY ALL)
WHERE orders_both >= 5
