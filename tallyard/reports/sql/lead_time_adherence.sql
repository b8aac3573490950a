WITH delivered AS (
    SELECT contract_id, arrived - po_date AS lead_days
    FROM typed_lines JOIN last_arrivals USING (po_line_id)
    WHERE arrived >= po_date)
SELECT * EXCLUDE (slower, days), if(agreed_lead_time_days IS NULL, NULL, slower) AS lines_over,
       quotient(days, lines_delivered) AS avg_lead_days
FROM (SELECT contract_id, supplier_id, agreed_lead_time_days, count(lead_days) AS lines_delivered,
             count(*) FILTER (lead_days > agreed_lead_time_days) AS slower, sum(lead_days) AS days
      FROM clean_contracts LEFT JOIN delivered USING (contract_id)
      WHERE contract_id IS NOT NULL
      GROUP BY ALL)
