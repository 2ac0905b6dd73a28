SELECT * FROM genre_vocabulary_rows
