WITH compared AS (
    SELECT after.po_line_id, before.po_line_id IS NULL AS is_new,
           [name FOR name IN json_keys(to_json(after))
                 IF (to_json(after) -> name) IS DISTINCT FROM (to_json(before) -> name)] AS changed,
           (ifnull(after.amount::DECIMAL(28,2), 0) - ifnull(before.amount, 0))::DECIMAL(28,2) AS amount_delta,
           (after.promised_delivery_date - before.promised_delivery_date)::INTEGER AS promise_shift_days
    FROM (SELECT * EXCLUDE (extract_date) FROM upsert_lines) after
    LEFT JOIN typed_lines before ON before.po_line_id = after.po_line_id)
SELECT po_line_id, if(is_new, 'insert', 'update') AS change_type,
       if(is_new, NULL, array_to_string(changed, ',')) AS changed_columns, amount_delta, promise_shift_days
FROM compared
WHERE po_line_id IS NOT NULL AND changed <> []
