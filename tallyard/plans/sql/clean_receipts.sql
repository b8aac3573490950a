-- Each delivery's least record, without the load time.
SELECT COLUMNS('_id$'),
       COLUMNS('receipt_date')::DATE,
       nullif(trim(COLUMNS('warehouse'), ' '), ''),
       COLUMNS('^qty_')::INTEGER,
       nullif(trim(COLUMNS('reject_reason'), ' '), ''),
       kept.qty_rejected::INTEGER >= 1 AS is_rejected
FROM (SELECT DISTINCT ON (receipt_id) * FROM receipts_qc ORDER BY COLUMNS(*) NULLS LAST) kept
