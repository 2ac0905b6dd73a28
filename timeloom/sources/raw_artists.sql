-- raw_artists: latest version of each artist record, kept when its type is Group, Orchestra or Choir.
SELECT id AS mbid,
       name,
       type,
       struct_extract(life_span, 'begin') AS "begin",
       struct_extract(life_span, 'end') AS "end",
       struct_extract(life_span, 'ended') AS ended,
       country,
       struct_extract(begin_area, 'name') AS begin_area,
       coalesce(list_transform(genres, lambda g: {'mbid': g.id, 'name': g.name, 'votes': g.count}), []) AS genres,
       coalesce(list_transform(list_filter(relations, lambda r: r.type = 'member of band'),
                               lambda r: {'mbid': r.artist.id, 'begin': struct_extract(r, 'begin'), 'end': struct_extract(r, 'end')}), []) AS members
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) AS rn FROM artist_records) AS v
WHERE rn = 1 AND type IN ('Group', 'Orchestra', 'Choir')
