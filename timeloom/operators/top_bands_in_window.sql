SELECT window_start, rank, i, name, n_albums, greatest(bands - 300, 0) AS hidden
FROM (
    SELECT w.window_start, f.i, f.name, f.n_albums,
           row_number() OVER (PARTITION BY w.window_start ORDER BY f.n_albums DESC, f.i) AS rank,
           count(*) OVER (PARTITION BY w.window_start) AS bands
    FROM frieze_rows AS f
    JOIN (SELECT unnest(range(1850, 1998)) AS window_start) AS w ON f.y0 <= w.window_start + 29 AND f.y1 >= w.window_start
) AS present
WHERE rank <= 300
