WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY supplier_id) AS size
    FROM (SELECT DISTINCT supplier_id, item_id FROM typed_lines WHERE item_id IS NOT NULL)
    QUALIFY size >= 5)
SELECT a.supplier_id AS supplier_a, b.supplier_id AS supplier_b, count(*) AS shared_items,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM offers a JOIN offers b USING (item_id)
WHERE a.supplier_id < b.supplier_id
GROUP BY a.supplier_id, b.supplier_id, a.size, b.size
HAVING similarity >= 0.5
