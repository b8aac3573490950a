WITH months AS (
    SELECT *, percent(lines_delayed, lines_total) AS delayed_share_pct
    FROM (SELECT supplier_id, date_trunc('month', promised_delivery_date)::DATE AS promise_month,
                 count(*) AS lines_total, count(*) FILTER (arrived > promised_delivery_date) AS lines_delayed
          FROM typed_lines JOIN last_arrivals USING (po_line_id)
          WHERE supplier_id IS NOT NULL AND arrived - promised_delivery_date IS NOT NULL
          GROUP BY ALL))
SELECT * EXCLUDE (late, total, previous), percent(late, total) AS rolling_share_pct,
       (delayed_share_pct - previous)::DECIMAL(18,2) AS change_points
FROM (SELECT this.*, sum(other.lines_delayed) AS late, sum(other.lines_total) AS total,
             max(other.delayed_share_pct)
                 FILTER (date_diff('month', other.promise_month, this.promise_month) = 1) AS previous
      FROM months this JOIN months other USING (supplier_id)
      WHERE date_diff('month', other.promise_month, this.promise_month) BETWEEN 0 AND 2
      GROUP BY ALL)
