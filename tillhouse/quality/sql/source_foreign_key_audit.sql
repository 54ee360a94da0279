SELECT table_name, row_id, column_name, parent_table, named_id AS missing_id FROM checked_reference WHERE is_broken
