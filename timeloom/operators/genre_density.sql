SELECT * FROM density_rows
