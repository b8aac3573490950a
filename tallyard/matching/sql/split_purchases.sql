WITH whole_orders AS (
    SELECT supplier_id, dept_id, buyer, po_id, min(po_date) AS po_date, sum(amount)::DECIMAL(28,2) AS order_amount
    FROM typed_lines
    WHERE po_id IS NOT NULL AND po_date IS NOT NULL AND po_status IS DISTINCT FROM 'Отменён'
    GROUP BY ALL),
small_orders AS (
    SELECT whole_orders.*, arg_max(limit_amount, (valid_from, limit_id)) AS order_limit
    FROM whole_orders JOIN approval_limits USING (dept_id)
    WHERE valid_from <= po_date AND limit_amount IS NOT NULL
    GROUP BY ALL
    HAVING order_amount > 0 AND order_amount < order_limit),
suspect_groups AS (
    SELECT supplier_id, dept_id, buyer, min(po_date) AS opens, closes, day_limit
    FROM (SELECT DISTINCT supplier_id, dept_id, buyer, po_date AS closes, order_limit AS day_limit FROM small_orders)
    JOIN small_orders USING (supplier_id, dept_id, buyer)
    WHERE closes - po_date BETWEEN 0 AND 2
    GROUP BY ALL
    HAVING sum(order_amount) >= day_limit AND count(*) > 1),
chained AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY supplier_id, dept_id, buyer ORDER BY closes) AS run
    FROM (SELECT *, opens > lag(closes) OVER (PARTITION BY supplier_id, dept_id, buyer ORDER BY closes) AS is_apart
          FROM suspect_groups)),
runs AS (
    SELECT supplier_id, dept_id, buyer, run, min(opens) AS first_date, max(closes) AS last_date FROM chained GROUP BY ALL)
SELECT supplier_id, dept_id, buyer, po_id, po_date, order_amount, order_limit AS limit_amount, first_date, last_date,
       count(*) OVER same_run AS order_count, (sum(order_amount) OVER same_run)::DECIMAL(28,2) AS amount_total
FROM small_orders JOIN runs USING (supplier_id, dept_id, buyer)
WHERE po_date BETWEEN first_date AND last_date
WINDOW same_run AS (PARTITION BY supplier_id, dept_id, buyer, run)
