SELECT supplier_id, supplier_name, lines_total, lines_delayed,
       percent(lines_delayed, lines_total) AS delayed_share_pct,
       quotient(days, lines_total) AS avg_delay_days,
       worst::INTEGER AS max_delay_days
FROM (SELECT supplier_id, count(*) AS lines_total, count(*) FILTER (late > 0) AS lines_delayed,
             sum(late) AS days, max(late) AS worst
      FROM (SELECT supplier_id, if(arrived > promised_delivery_date, arrived - promised_delivery_date, 0) AS late
            FROM clean_lines JOIN last_arrivals USING (po_line_id))
      GROUP BY ALL)
LEFT JOIN clean_suppliers USING (supplier_id)
