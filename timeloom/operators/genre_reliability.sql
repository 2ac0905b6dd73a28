SELECT * FROM genre_reliability_rows
