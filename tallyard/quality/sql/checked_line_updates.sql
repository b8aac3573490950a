-- The daily extracts' rows, each with the list of its malformed cells.
WITH cells AS (
    SELECT *,
           [{name: 'po_date', raw: po_date},
            {name: 'requested_delivery_date', raw: requested_delivery_date},
            {name: 'promised_delivery_date', raw: promised_delivery_date}] AS days,
           [{name: 'qty_ordered', raw: qty_ordered}] AS integers,
           [{name: 'unit_price', raw: unit_price}, {name: 'amount', raw: amount}] AS money
    FROM po_line_updates)
SELECT * EXCLUDE (days, integers, money),
       [cell FOR cell IN
            [c FOR c IN days IF NOT regexp_full_match(c.raw, ' *\d{4}-\d\d?-\d\d? *')
                                OR ifnull(year(TRY_CAST(c.raw AS DATE)), 0) < 1]
            || [c FOR c IN integers IF NOT regexp_full_match(c.raw, ' *[-+]?\d+ *')
                                       OR TRY_CAST(c.raw AS INTEGER) IS NULL]
            || [c FOR c IN money IF NOT regexp_full_match(c.raw, ' *[-+]?\d+(\.\d+)? *')
                                    OR TRY_CAST(c.raw AS DECIMAL(18,2)) IS NULL]
        IF cell.raw IS NOT NULL] AS faults
FROM cells
