-- genre_reliability_rows: per vocabulary genre, credit rows (candidate, credited band, genre element)
-- and the share of them on co-credited candidates, rounded half away from zero to one decimal.
SELECT v.genre_mbid,
       coalesce(r.n, 0) AS n_candidate_credits,
       CASE WHEN coalesce(r.n, 0) > 0 THEN CAST((2000 * r.m + r.n) // (2 * r.n) AS DOUBLE) / 10 END AS multi_artist_drop_pct
FROM genre_vocabulary_rows AS v
LEFT JOIN (SELECT g.mbid AS genre, count(*) AS n, count(*) FILTER (WHERE x.multi) AS m
           FROM (SELECT c.rg_mbid, c.multi, u.artist
                 FROM candidate_release_rows AS c, unnest(c.credited) AS u(artist)) AS x
           JOIN raw_artists AS a ON a.mbid = x.artist, unnest(a.genres) AS t(g)
           GROUP BY g.mbid) AS r ON r.genre IS NOT DISTINCT FROM v.genre_mbid
