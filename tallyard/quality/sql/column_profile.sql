SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (replace(value, ' ', '') = '') AS blank_count,
       count(*) FILTER (replace(value, ' ', '') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value, nullif(max(uses), 0) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS uses FROM staged_cells)
GROUP BY ALL
