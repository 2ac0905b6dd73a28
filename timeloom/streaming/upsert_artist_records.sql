SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) AS rn FROM artist_records) AS v
WHERE rn = 1
