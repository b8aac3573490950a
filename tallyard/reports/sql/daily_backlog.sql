WITH ordered AS (
    SELECT dept_id, po_date, amount, promised_delivery_date, completed_date
    FROM typed_lines line LEFT JOIN line_delivery_facts USING (po_line_id)
    WHERE po_date IS NOT NULL AND line.qty_ordered > 0 AND po_status IS DISTINCT FROM 'Отменён'),
calendar AS (
    SELECT dept_id, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT dept_id FROM ordered))
SELECT calendar.dept_id, day AS backlog_date, count(po_date) AS open_lines,
       ifnull(sum(amount), 0)::DECIMAL(28,2) AS open_amount,
       count(*) FILTER (promised_delivery_date < day) AS overdue_lines
FROM calendar
LEFT JOIN ordered ON ordered.dept_id IS NOT DISTINCT FROM calendar.dept_id
                 AND day >= po_date AND day < ifnull(completed_date, DATE 'infinity')
GROUP BY ALL
