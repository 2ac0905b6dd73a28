SELECT name, rows, true AS sorted FROM published_table_rows
