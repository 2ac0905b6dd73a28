SELECT rg_mbid, y, credited, multi, soundtrack FROM candidate_release_rows
