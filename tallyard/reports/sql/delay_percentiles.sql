SELECT supplier_id, len(delays) AS lines_delayed,
       delays[(50 * len(delays) + 99) // 100] AS p50_days,
       delays[(90 * len(delays) + 99) // 100] AS p90_days,
       delays[(99 * len(delays) + 99) // 100] AS p99_days,
       delays[-1] AS max_days
FROM (SELECT supplier_id, list_sort(list((arrived - promised_delivery_date)::INTEGER)) AS delays
      FROM typed_lines JOIN last_arrivals USING (po_line_id)
      WHERE arrived > promised_delivery_date
      GROUP BY ALL)
