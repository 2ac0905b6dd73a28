-- band_rows: the published bands table (genres sorted by votes desc, name, id; NULLs last).
SELECT mbid, name, type, y0_declared, y_end_declared, ended, country, begin_area,
       list_transform(list_sort(list_transform(genres, lambda g: {'k1': g.votes IS NULL, 'k2': -g.votes,
                                                                 'k3': g.name IS NULL, 'k4': g.name,
                                                                 'k5': g.mbid IS NULL, 'k6': g.mbid, 'g': g})),
                      lambda x: x.g) AS genres,
       y_first_album, y_last_album, y0, y0_source, y_end, y_end_source,
       CASE WHEN y0 IS NOT NULL THEN least(2026, coalesce(y_end, y0)) END AS y_presence_end
FROM lifespan_rows
