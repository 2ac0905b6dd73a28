SELECT * FROM frieze_rows
