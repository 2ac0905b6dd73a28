SELECT * FROM album_bound_rows
