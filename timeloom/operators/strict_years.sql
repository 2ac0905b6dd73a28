SELECT mbid, b AS begin_year, e AS end_year FROM dated_artists
