SELECT true AS verdict,
       count(*) FILTER (WHERE archive = 'artist.tar.xz' AND kept) AS artists_loaded,
       count(*) FILTER (WHERE archive = 'release-group.tar.xz' AND kept) AS release_groups_loaded
FROM dump_record_kept
