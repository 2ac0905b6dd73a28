SELECT name, rows FROM published_table_rows
