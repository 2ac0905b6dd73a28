SELECT * FROM album_rows
