SELECT po_line_id, extract_date, fault.name AS column_name, fault.raw AS raw_value
FROM (SELECT *, unnest(faults) AS fault FROM checked_line_updates)
