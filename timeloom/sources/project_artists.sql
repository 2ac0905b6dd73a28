SELECT * FROM raw_artists
