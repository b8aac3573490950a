SELECT DISTINCT ON (po_line_id) * FROM line_versions ORDER BY extract_date DESC NULLS LAST
