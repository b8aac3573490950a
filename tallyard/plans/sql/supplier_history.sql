SELECT supplier_id, (row_number() OVER by_day)::INTEGER AS version_no, supplier_name, status, payment_terms,
       day AS valid_from, lead(day) OVER by_day AS valid_to
FROM (SELECT *, [supplier_name, status, payment_terms] AS tracked
      FROM daily_supplier_records
      QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY supplier_id ORDER BY day))
WINDOW by_day AS (PARTITION BY supplier_id ORDER BY day)
