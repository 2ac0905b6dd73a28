-- corrected_artists: raw artists with begin/end replaced by a valid correction (one value per pair).
SELECT a.mbid, a.name, a.type,
       CASE WHEN fb.mbid IS NOT NULL THEN fb.value ELSE a."begin" END AS "begin",
       CASE WHEN fe.mbid IS NOT NULL THEN fe.value ELSE a."end" END AS "end",
       a.ended, a.country, a.begin_area, a.genres, a.members
FROM raw_artists AS a
LEFT JOIN (SELECT mbid, value FROM (
             SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY value IS NOT NULL, value NULLS FIRST,
                                          source NULLS FIRST, justification NULLS FIRST) AS rn
             FROM date_corrections WHERE field = 'begin') AS x WHERE rn = 1) AS fb ON fb.mbid = a.mbid
LEFT JOIN (SELECT mbid, value FROM (
             SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY value IS NOT NULL, value NULLS FIRST,
                                          source NULLS FIRST, justification NULLS FIRST) AS rn
             FROM date_corrections WHERE field = 'end') AS x WHERE rn = 1) AS fe ON fe.mbid = a.mbid
