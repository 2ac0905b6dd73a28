SELECT * FROM raw_release_groups
