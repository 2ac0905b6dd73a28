-- raw_release_groups: latest version of each release group, kept when its primary type is Album.
SELECT id AS mbid,
       title,
       first_release_date AS date,
       coalesce(secondary_types, []) AS secondary,
       coalesce(list_transform(artist_credit, lambda c: c.artist.id), []) AS artists
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated DESC) AS rn FROM release_group_records) AS v
WHERE rn = 1 AND primary_type = 'Album'
