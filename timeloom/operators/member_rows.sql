-- member_rows: distinct (band, person, strict begin year, strict end year), persons required.
SELECT DISTINCT a.mbid AS band_mbid, m.mbid AS person_mbid,
       CASE WHEN regexp_matches(m."begin", '^[0-9]{4}') THEN CAST(substr(m."begin", 1, 4) AS INTEGER) END AS y_begin,
       CASE WHEN regexp_matches(m."end", '^[0-9]{4}') THEN CAST(substr(m."end", 1, 4) AS INTEGER) END AS y_end
FROM raw_artists AS a, unnest(a.members) AS t(m)
WHERE m.mbid IS NOT NULL
