SELECT count(DISTINCT s.band_mbid) AS bands
FROM single_artist_release_rows AS s JOIN album_bound_rows AS b ON b.mbid = s.band_mbid
WHERE list_contains(s.secondary, 'Live') AND b.y_last_album IS NOT NULL AND s.y - b.y_last_album > 20
