SELECT 'artist' AS kind, CAST(timezone('UTC', last_updated) AS DATE) AS day, count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM artist_records GROUP BY 2
UNION ALL
SELECT 'release_group', CAST(timezone('UTC', last_updated) AS DATE), count(*), count(DISTINCT id)
FROM release_group_records GROUP BY 2
