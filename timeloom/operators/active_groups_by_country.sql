SELECT country, CAST(year AS INTEGER) AS year, count(DISTINCT mbid) AS groups
FROM (SELECT mbid, country, unnest(generate_series(greatest(y0, 1850), least(y_presence_end, 2026))) AS year
      FROM band_rows WHERE type = 'Group' AND y0 IS NOT NULL) AS v
GROUP BY country, year
