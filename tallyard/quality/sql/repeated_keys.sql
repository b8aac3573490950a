SELECT table_name, key_value, row_count, variant_count,
       ifnull(string_agg(column_name, ',' ORDER BY column_no) FILTER (differs), '') AS differing_columns
FROM (SELECT table_name, key_value, column_name, column_no, count(*) AS row_count,
             count(DISTINCT whole_row) AS variant_count, count(DISTINCT [value]) > 1 AS differs
      FROM staged_cells
      GROUP BY ALL)
WHERE row_count > 1
GROUP BY ALL
