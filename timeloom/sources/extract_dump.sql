SELECT count(*) FILTER (WHERE archive = 'artist.tar.xz' AND kept) AS artists_kept,
       count(*) FILTER (WHERE archive = 'artist.tar.xz' AND NOT kept) AS artists_dropped,
       count(*) FILTER (WHERE archive = 'release-group.tar.xz' AND kept) AS release_groups_kept,
       count(*) FILTER (WHERE archive = 'release-group.tar.xz' AND NOT kept) AS release_groups_dropped
FROM dump_record_kept
