SELECT table_name, column_name, parent_table, count(row_id) AS checked_rows,
       count(*) FILTER (is_broken) AS broken_rows
FROM foreign_key LEFT JOIN checked_reference USING (table_name, column_name, parent_table)
GROUP BY ALL
