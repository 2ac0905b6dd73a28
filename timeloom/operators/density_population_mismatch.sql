SELECT d.genre_mbid, d.year, d.present FROM density_rows AS d
WHERE d.present <> (SELECT count(*) FROM band_rows AS b, unnest(b.genres) AS t(g)
                    WHERE b.type = 'Group' AND t.g.mbid IS NOT DISTINCT FROM d.genre_mbid
                      AND b.y0 <= d.year AND d.year <= b.y_presence_end)
